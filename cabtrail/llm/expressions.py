"""Column helpers for texts handled inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
BLANK_RUN = "[ \\t-\\r]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.filter(F.split(text, BLANK_RUN), lambda w: w != "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text match a regular expression for one character."""
    return F.size(F.split(text, characters)) - 1
