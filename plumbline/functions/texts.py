"""String column helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

from plumbline.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def or_default(text: ColumnOrName, default: str | Column) -> Column:
    """Replace null or empty strings with ``default``."""
    text = as_column(text)
    return when(text != "", text).otherwise(default)
