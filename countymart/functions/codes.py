"""Geographic code repair and surrogate keys.

Numeric loaders drop leading zeros, so county `01001` lands as `1001` and a
survey row holds state `1` and county `1`. These expressions rebuild the text
codes the join needs, and give the same answer whether the input column is an
integer or text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from countymart.functions.columns import ColumnOrName, as_column


def zero_pad_code(col: ColumnOrName, width: int) -> Column:
    """Decimal text left-padded with '0' to `width`; longer text is cut to `width`.

    `1001` and `'01001'` both give `'01001'`. NULL stays NULL.
    """
    return F.lpad(as_column(col).cast("string"), width, "0")


def composite_code(*parts: tuple[ColumnOrName, int]) -> Column:
    """Pad each part to its own width, then concatenate.

    `composite_code(('state', 2), ('county', 3))` turns state 1, county 1 into
    `'01001'`. Padding the parts separately is what keeps `1, 11` and `11, 1`
    apart.
    """
    return F.concat(*[zero_pad_code(c, w) for c, w in parts])


def surrogate_key(cols: Sequence[ColumnOrName], sep: str = "-") -> Column:
    """Readable key such as `'01001-2024-US PRESIDENT'`.

    Any NULL part makes the key NULL (unlike `concat_ws`, which would skip it
    and silently produce a shorter, colliding key).
    """
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(as_column(c).cast("string"))
    return F.concat(*pieces)
