"""Word splitting for line-oriented text streams."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on the single space character only.

    Case, punctuation, tabs, line breaks and non-ASCII characters stay
    inside tokens; empty tokens (from repeated or edge blanks) are
    dropped; a null line gives null, which explodes to nothing.  Built
    from code-generated array functions (no lambda), so it stays inside
    whole-stage code generation.
    """
    return F.array_remove(F.split(line, " ", -1), "")


def split_text(text: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty tokens."""
    return F.split(text, re.escape(sep), -1)
