"""Strict text-field parsers for raw log lines.

Each parser returns NULL for text it does not accept, so a record is valid
exactly when every required parsed field is non-NULL.  ANSI-safe: nothing here
raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes.  A decimal integer with an optional sign; a plain decimal
# number with optional fraction and exponent; a timestamp laid out exactly as
# yyyy-MM-dd HH:mm:ss.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(parts, index: int) -> Column:
    """The ``index``-th element of a split array, NULL when the array is short."""
    return F.get(_col(parts), F.lit(index))


def parse_int(text, trim: bool = True) -> Column:
    """A 32-bit integer, or NULL when the text is not one (or out of range)."""
    t = F.trim(_col(text)) if trim else _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_finite_double(text, trim: bool = True) -> Column:
    """A finite double; NaN, infinities and other spellings give NULL."""
    t = F.trim(_col(text)) if trim else _col(text)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_any_double(text) -> Column:
    """A double in any spelling Spark accepts (NaN and Infinity included)."""
    return _col(text).try_cast("double")


def parse_wall_clock(text, strip_quotes: bool = False) -> Column:
    """A ``TIMESTAMP_NTZ`` from exactly ``yyyy-MM-dd HH:mm:ss`` on a real day."""
    t = _col(text)
    if strip_quotes:
        t = F.regexp_replace(t, "'", "")
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_flag(text) -> Column:
    """``true`` in any letter case is true; any other text is false."""
    return F.coalesce(F.lower(_col(text)) == F.lit("true"), F.lit(False))


def hidden_path(path) -> Column:
    """True when a path component starts with ``_`` or ``.`` (hidden or temporary)."""
    return F.exists(F.split(_col(path), "/"), lambda part: part.startswith("_") | part.startswith("."))


def evaluated_once(df):
    """The same rows, with every column computed once per row.

    Filtering on a column derived from many parsed fields makes Catalyst
    substitute the parse expressions into the filter, where each field is
    split from the line again.  A one-element ``inline`` generator is a plan
    boundary filters do not cross, so the parse runs once per line.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
