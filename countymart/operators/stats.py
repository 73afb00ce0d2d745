"""Per-group least squares from one pass of central moments.

The fit needs only the number of rows, the means and the covariances. Those are
one hash aggregate per group (map-side partial moments, so no group is ever
gathered in one task); the small per-group systems are then solved with numpy
inside `mapInPandas`, one row per group, without leaving Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _s(*names: str) -> str:
    return "__s_" + "_".join(names)


def least_squares(
    df: DataFrame,
    by: Sequence[str],
    y: str,
    xs: Sequence[str],
    coef_names: Sequence[str],
    min_rows: int | None = None,
) -> DataFrame:
    """Fit y = intercept + sum(b_i x_i) per group over rows with no NULL.

    Returns `by`, n, intercept, one coefficient per name in `coef_names` and
    r_squared. Every coefficient and r_squared is NULL when n < `min_rows`
    (default: number of coefficients + 1) or the regressors with the
    constant are linearly dependent. Dependence is judged on correlations, so
    neither units nor single huge values matter.
    """
    xs = list(xs)
    p = len(xs)
    min_rows = p + 1 if min_rows is None else min_rows
    complete = F.lit(True)
    for c in [y, *xs]:
        complete = complete & F.col(c).isNotNull()
    value = {c: F.when(complete, F.col(c).cast("double")) for c in [y, *xs]}
    vars_ = [*xs, y]
    aggs = [F.count_if(complete).cast("long").alias("n")]
    aggs += [F.avg(value[c]).alias(_s(c)) for c in vars_]
    for i, a in enumerate(vars_):
        aggs += [F.covar_pop(value[a], value[b]).alias(_s(a, b)) for b in vars_[i:]]
    sums = df.groupBy(*by).agg(*aggs)

    by_fields = [sums.schema[c] for c in by]
    out_schema = T.StructType(
        by_fields
        + [T.StructField("n", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in ["intercept", *coef_names, "r_squared"]]
    )

    # Column names the solver reads, resolved here so the function shipped to
    # the Python workers needs nothing from this package.
    by_names = list(by)
    sx_cols = [_s(c) for c in xs]
    sxx_cols = [[_s(a, b) if i <= j else _s(b, a) for j, b in enumerate(xs)] for i, a in enumerate(xs)]
    sxy_cols = [_s(c, y) for c in xs]
    sy_col, syy_col = _s(y), _s(y, y)
    out_names = ["intercept", *coef_names, "r_squared"]
    field_names = out_schema.fieldNames()

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                n = 0 if pd.isna(rec["n"]) else int(rec["n"])
                res = {c: rec[c] for c in by_names}
                res["n"] = n
                fit = None
                if n >= min_rows and n > 0:
                    mx = np.array([rec[c] for c in sx_cols], dtype=float)
                    cxx = np.array([[rec[c] for c in row] for row in sxx_cols], dtype=float).reshape(p, p)
                    cxy = np.array([rec[c] for c in sxy_cols], dtype=float)
                    my, cyy = float(rec[sy_col]), float(rec[syy_col])
                    if p == 0:
                        fit = (my, None if cyy <= 0 else 0.0)
                    elif np.diag(cxx).min() > 0:
                        scale = np.sqrt(np.diag(cxx))
                        related = cxx / np.outer(scale, scale)
                        if np.linalg.svd(related, compute_uv=False).min() > 1e-10:
                            b = np.linalg.solve(related, cxy / scale) / scale
                            r2 = None if cyy <= 0 else float(b @ cxy) / cyy
                            fit = (my - float(b @ mx), *b.tolist(), r2)
                for c, v in zip(out_names, fit or [None] * len(out_names)):
                    res[c] = v
                out.append(res)
            yield pd.DataFrame(out, columns=field_names)

    return sums.mapInPandas(solve, out_schema)


def correlation(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: rows with both values, and their Pearson correlation.

    NULL when fewer than two rows or either column has zero variance.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    g = df.groupBy(*by).agg(
        F.count_if(both).cast("long").alias("counties"),
        F.covar_pop(xv, yv).alias("cxy"),
        F.var_pop(xv).alias("vx"),
        F.var_pop(yv).alias("vy"),
    )
    # `F.corr` divides by zero under ANSI mode when a variance is 0; dividing
    # the central moments with try_divide gives the same value, or NULL.
    r = F.try_divide(F.col("cxy"), F.sqrt(F.col("vx") * F.col("vy")))
    ok = (F.col("counties") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return g.select(*by, "counties", F.when(ok, r).alias("correlation"))
