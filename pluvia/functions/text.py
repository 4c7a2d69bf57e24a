"""Tokens of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, line feed,
# carriage return and form feed.  Vertical tab, no-break space and ideographic
# space are not separators, and case, punctuation and Unicode form are kept.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


# The separators: runs of space, tab, line feed, carriage return, form feed.
SEPARATOR_PATTERN = r"[ \t\n\r\f]+"


def tokens(c: Column) -> Column:
    """Array of the tokens of a line, in order; empty for a blank line.

    Splitting on separator runs leaves an empty string where a line starts
    or ends with a separator; those are dropped.  This yields exactly the
    matches of ``TOKEN_PATTERN`` and is cheaper than extracting them.
    """
    return F.filter(F.split(c, SEPARATOR_PATTERN), lambda t: t != "")
