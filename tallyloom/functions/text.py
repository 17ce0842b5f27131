"""Column expressions for splitting text into tokens and item sequences.

Two splitting rules are used throughout the library and must not be mixed:

* Word tokens are maximal runs of characters other than space, tab, LF, CR and
  form feed.  Vertical tab, no-break space and other Unicode spaces belong to a
  token.  No token is empty.
* Item sequences split a line at every single space.  Leading and inner empty
  items are kept, trailing empty items are dropped, an empty line gives
  ``[""]`` and a line of only spaces gives ``[]``.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that end a word token: space, tab, LF, CR, form feed.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: str | Column) -> Column:
    """Array of the word tokens of ``line`` in order; null for a null line."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def strip_one_cr(line: str | Column) -> Column:
    """``line`` without one trailing carriage return, as left by CRLF files."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_items(line: str | Column) -> Column:
    """Ordered array of items of a basket line split at every single space.

    One trailing CR is removed first.  Trailing empty items are dropped
    (``rtrim`` removes spaces only), leading and inner ones stay.
    """
    s = strip_one_cr(line)
    trimmed = F.rtrim(s)
    only_spaces = (trimmed == F.lit("")) & (s != F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )
