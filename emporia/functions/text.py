"""Text clean-up.

Exports pad ids and codes with spaces, tabs and other Unicode blanks.  ``strip`` removes
all of them from both ends and keeps everything else (case, inner spaces, empty strings).
"""

from pyspark.sql import Column, functions as F

# Characters treated as white space when stripping: the ASCII controls TAB..CR, the
# separators FS, GS, RS, US, SPACE, NEXT LINE, NO-BREAK SPACE, OGHAM SPACE MARK, the
# EN QUAD..HAIR SPACE block, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE (Python's ``str.isspace`` set).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE``); null stays null.

    ``btrim`` with an explicit character set runs inside whole-stage codegen and, unlike a
    regular expression, needs no per-row pattern matching.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c.cast("string"), F.lit(WHITESPACE))


def is_padded(col: Column | str) -> Column:
    """True for a non-null value that changes when stripped, false otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c != strip(c), F.lit(False))
