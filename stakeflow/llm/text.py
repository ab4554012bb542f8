"""Column expressions for words and lines, shared by the text operators.

A word is a run of characters other than the blank and the control characters
0x09 to 0x0D; other Unicode spaces belong to words.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    The optimiser may copy the expression behind a column into every place that
    uses it. Inside a lambda over an array, that would split a text again for
    each of its words; a lambda variable is never copied.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null and blank texts."""
    return bind(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)),
                lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, _SPACE_RUN)))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def lines(text: Column) -> Column:
    """``text`` cut at line feeds; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    Pure ASCII text takes the fast built-in; ``lower`` would change accented
    capitals too, so other text is translated letter by letter.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
