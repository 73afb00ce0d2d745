"""Arithmetic used by the staging and mart models.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen. Division never raises: a zero or NULL divisor gives NULL.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from countymart.functions.columns import ColumnOrName, as_column


def null_negative(col: ColumnOrName) -> Column:
    """Negative survey values are suppression sentinels (-666666666 and
    relatives); they become NULL. Zero is a real value and is kept."""
    c = as_column(col)
    return F.when(c < 0, F.lit(None)).otherwise(c)


def row_sum(cols: Sequence[ColumnOrName]) -> Column:
    """Add columns within a row; a NULL term makes the sum NULL."""
    return reduce(operator.add, [as_column(c) for c in cols])


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Floating-point division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(as_column(num).cast("double"), as_column(den).cast("double"))


def two_party_share(a: ColumnOrName, b: ColumnOrName) -> Column:
    """`a / (a + b)`; NULL when both are 0 or either is NULL."""
    return safe_divide(a, as_column(a) + as_column(b))
