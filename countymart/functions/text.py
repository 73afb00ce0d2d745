"""Text cleaning expressions for labels and names.

Labels in landed files arrive in mixed case with stray blanks (`' us president'`,
`'Total '`). Every comparison in the library happens after these expressions, so
label case and outer blanks never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from countymart.functions.columns import ColumnOrName, as_column

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_text(col: ColumnOrName) -> Column:
    """Strip white space from both ends and keep the case.

    `F.trim` removes only the space character; this removes every Unicode
    white-space character while staying a plain codegen expression.
    """
    return F.btrim(as_column(col), F.lit(UNICODE_WHITESPACE))


def normalize_label(col: ColumnOrName) -> Column:
    """Trim both ends and upper-case: `' democrat '` becomes `'DEMOCRAT'`."""
    return F.upper(trim_text(col))
