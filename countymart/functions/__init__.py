"""Column expressions: label cleaning, code repair, keys and safe arithmetic."""

from countymart.functions.codes import composite_code, surrogate_key, zero_pad_code
from countymart.functions.columns import ColumnOrName, as_column
from countymart.functions.numeric import (
    null_negative,
    row_sum,
    safe_divide,
    two_party_share,
)
from countymart.functions.text import UNICODE_WHITESPACE, normalize_label, trim_text

__all__ = [
    "ColumnOrName",
    "UNICODE_WHITESPACE",
    "as_column",
    "composite_code",
    "normalize_label",
    "null_negative",
    "row_sum",
    "safe_divide",
    "surrogate_key",
    "trim_text",
    "two_party_share",
    "zero_pad_code",
]
