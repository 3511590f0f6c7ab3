"""Strict parsing of numbers held as text.

Everything is decided on the decimal digits themselves: no value passes
through a double, so long numbers keep their exact meaning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and ASCII digits only.
SIGNED_DIGITS = r"\A-?[0-9]+\z"
# Sign and ASCII digits, with nothing else.
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
# The same, short enough for any long.
SHORT_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# No long has more digits; exponents are clamped far beyond any text's length.
_LONG_DIGITS = 19
_FAR = 1 << 40


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing space characters (only U+0020)."""
    return F.trim(col)


def strict_code(col: Column) -> Column:
    """The cell trimmed of spaces as an int when it is '-'? and ASCII digits, else null."""
    t = trim_spaces(col)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))


def _parts(t: Column) -> Column:
    """A decimal number's significant ``digits``, and how many of them stand before the ``point``."""
    whole = F.regexp_extract(t, r"\A[+-]?([0-9]*)", 1)
    fraction = F.regexp_extract(t, r"\.([0-9]*)", 1)
    exponent = F.regexp_extract(t, r"[eE]([+-]?[0-9]+)\z", 1)

    def power(e: Column) -> Column:
        far = F.when(e.startswith("-"), F.lit(-_FAR)).otherwise(F.lit(_FAR))
        return F.when(e == "", F.lit(0)).otherwise(F.greatest(F.least(F.coalesce(e.try_cast("long"), far), F.lit(_FAR)), F.lit(-_FAR)))

    def parts(p: Column) -> Column:
        every = F.concat(p["whole"], p["fraction"])
        bare = F.regexp_replace(every, r"\A0+", "")
        point = F.length(p["whole"]) + p["power"] - (F.length(every) - F.length(bare))
        return F.struct(F.regexp_replace(bare, r"0+\z", "").alias("digits"), point.alias("point"))

    return once(F.struct(whole.alias("whole"), fraction.alias("fraction"), once(exponent, power).alias("power")), parts)


def truncated(t: Column) -> Column:
    """A decimal number's text truncated toward zero as a long; null when out of range."""

    def kept(p: Column) -> Column:
        places = F.least(F.greatest(p["point"], F.lit(0)), F.lit(_LONG_DIGITS)).cast("int")
        sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
        number = F.concat(sign, F.rpad(F.substring(p["digits"], F.lit(1), places), places, F.lit("0")))
        none = (p["digits"] == "") | (p["point"] <= 0)
        return F.when(none, F.lit(0).cast("long")).when(p["point"] <= _LONG_DIGITS, number.try_cast("long"))

    return once(_parts(t), kept)


def decimal_places(t: Column) -> Column:
    """How many digits a decimal number has after its point, trailing zeros aside."""
    places = lambda p: F.when(p["digits"] == "", F.lit(0)).otherwise(F.greatest(F.length(p["digits"]) - p["point"], F.lit(0)))
    return once(_parts(t), places)


def truncated_long(col: Column, missing: int = -1) -> Column:
    """Read a cell as a decimal number and truncate it toward zero.

    Surrounding spaces are ignored.  Null, empty or unparsable cells,
    infinities and values outside the long range give ``missing``.
    """
    t = trim_spaces(col)
    other = once(t, lambda t: F.when(t.rlike(DECIMAL_NUMBER), truncated(t)))
    return F.coalesce(F.when(t.rlike(SHORT_INTEGER), t.try_cast("long")).otherwise(other), F.lit(missing)).cast("long")


def finite_double(t: Column) -> Column:
    """The text as a double; null when it is no number or too large for one."""
    d = t.try_cast("double")
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def is_missing_number(col: Column) -> Column:
    """True where a numeric value is null or NaN."""
    return col.isNull() | F.isnan(col)
