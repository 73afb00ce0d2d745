"""Aggregations that keep reported totals from being counted twice.

All of them are single `groupBy().agg()` calls over built-in expressions, so
Spark plans a partial (map-side) aggregate before the shuffle: a hot key, such
as one county holding a tenth of all lines, is collapsed inside each map task
before any row crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countymart.functions.columns import ColumnOrName, as_column


def conditional_sum(predicate: Column, value: ColumnOrName) -> Column:
    """Sum `value` where `predicate` holds; other rows add 0.

    A row where the predicate holds and the value is NULL is skipped, so the
    sum is NULL only when every term is NULL (a lone NULL row, not an absent
    one).
    """
    return F.sum(F.when(predicate, as_column(value)).otherwise(F.lit(0)))


def prefer_total_sum(mode: ColumnOrName, value: ColumnOrName, label: str = "TOTAL") -> Column:
    """Aggregate: sum of the `label` rows if the group has any, else of all rows.

    Several states report a TOTAL line beside its per-mode lines; adding them
    would double the votes. Only the exact label counts as a total and a NULL mode
    is a per-mode row. NULL values are skipped and a sum of only NULLs is NULL, but
    beside a total every other row counts as 0, so a NULL total gives 0 there.
    """
    is_total = as_column(mode) == F.lit(label)
    return F.when(F.count_if(is_total) > 0, conditional_sum(is_total, value)).otherwise(F.sum(as_column(value)))


def collapse_prefer_total(
    df: DataFrame,
    keys: Sequence[str],
    mode: str,
    value: str,
    out: str,
    label: str = "TOTAL",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group on `keys` and collapse vote modes with `prefer_total_sum`."""
    aggs = [prefer_total_sum(mode, value, label).alias(out)]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def pivot_conditional(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    columns: Mapping[str, str],
    value: str,
    others: str | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Turn category rows into columns with one conditional sum per label.

    `columns` maps a label to its output column. An absent label gives 0, a
    lone NULL value gives NULL (`DataFrame.pivot` would give NULL for both).
    `others`, if given, names a column summing every label not listed.
    """
    cat = F.col(category)
    aggs = [conditional_sum(cat == F.lit(label), value).alias(name) for label, name in columns.items()]
    if others is not None:
        listed = cat.isin(list(columns))
        aggs.append(F.sum(F.when(listed, F.lit(0)).otherwise(F.col(value))).alias(others))
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def global_max_default(df: DataFrame, col: str, default: int = 0) -> Column:
    """Whole-table maximum with a default, as a lazy scalar subquery.

    Spark evaluates the subquery once; nothing is collected to the Spark driver.
    """
    return df.agg(F.coalesce(F.max(col), F.lit(default))).scalar()


def greatest_value_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose `col` equals the table's greatest value (e.g. the newest file)."""
    return df.where(F.col(col) == df.agg(F.max(col)).scalar())


def least_value_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose `col` equals the table's least value (e.g. the oldest file)."""
    return df.where(F.col(col) == df.agg(F.min(col)).scalar())
