"""ZIP, number, rounding and land-use expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelrank.functions.keys import drop_float_suffix, zero_fill
from parcelrank.functions.text import col_of, strip_ws

# A plain decimal number: optional sign, digits with an optional fraction or a
# bare leading-dot fraction, optional exponent.
DECIMAL_PATTERN = "\\A[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def clean_zip(c: Column | str) -> Column:
    """Five-character ZIP as the job compares them.

    Missing reads as ``nan``; one trailing ``.0`` is dropped *before* stripping;
    ``nan``/``none`` in any case become empty; then zero-fill to 5 without
    truncating (ZIP+4 stays as it is). Never null.
    """
    s = strip_ws(drop_float_suffix(F.coalesce(col_of(c), F.lit("nan"))))
    s = F.when(F.lower(s).isin("nan", "none"), F.lit("")).otherwise(s)
    return zero_fill(s, 5)


def to_number(c: Column | str) -> Column:
    """Double from plain decimal text; anything else (``abc``, ``12 units``, ``inf``, ``25d``) is null."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def round_half_even(c: Column | str, decimals: int = 1) -> Column:
    """Round to ``decimals`` places, ties to even (40.25 -> 40.2)."""
    scale = float(10**decimals)
    return F.rint(col_of(c) * scale) / scale


def is_code(c: Column | str, code: str) -> Column:
    """Non-null boolean: the stripped value equals ``code`` exactly."""
    return F.coalesce(strip_ws(c) == F.lit(code), F.lit(False))
