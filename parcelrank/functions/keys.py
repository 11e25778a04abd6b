"""Parcel-key expressions.

A parcel key (BBL) is 10 digits: borough (1), block (5) and lot (4).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelrank.functions.text import WHITESPACE_CLASS, col_of, strip_ws

_KEY_WIDTH = 10
_ALL_ZEROS = "0" * _KEY_WIDTH
# Marker placed between added zeros and the value while zero-filling (a NUL
# character, which a cleaned value never needs to start with).
_MARK = "\x00"


def drop_float_suffix(c: Column | str) -> Column:
    """Remove one trailing ``.0`` (a float export artifact), also before a final newline."""
    return F.regexp_replace(col_of(c), "\\.0(\\n?)\\z", "$1")


def zero_fill(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width``; zeros go after a leading sign; never truncates.

    The zeros are written in front of a marker, then a sign right after the
    marker moves in front of them.
    """
    c = col_of(c)
    zeros = F.repeat(F.lit("0"), F.greatest(F.lit(width) - F.length(c), F.lit(0)))
    return F.regexp_replace(F.concat(zeros, F.lit(_MARK), c), "\\A(0*)\\x00([+-]?)", "$2$1")


def key_from_digits(digits: Column) -> Column:
    """The 10-digit key of a digit string: left-padded; null when longer than 10 or all zeros.

    Padding with a non-digit filler to 11 characters shows in one expression
    whether the string fit into 10 (a filler then leads) without truncating it.
    """
    framed = F.regexp_extract(F.lpad(digits, _KEY_WIDTH + 1, "x"), "\\Ax(.{10})\\z", 1)
    return F.nullif(F.nullif(F.translate(framed, "x", "0"), F.lit("")), F.lit(_ALL_ZEROS))


def canonical_key(c: Column | str) -> Column:
    """Canonical 10-digit key from raw key text, or null when it cannot be one.

    Strip whitespace, drop one trailing ``.0``, keep ASCII digits only and pad to
    10. Longer results and the all-zero key are null. Only one ``.0`` is removed
    and exponents are not evaluated, so ``1001230045.00`` and ``1.001230045E9``
    are null while ``1.0123E9`` becomes ``0000101239``. (A ``.0`` followed only by
    whitespace is the suffix of the stripped text; every other character that is
    not a digit is deleted, so one pattern does all three steps.)
    """
    digits = F.regexp_replace(col_of(c), f"\\.0{WHITESPACE_CLASS}*\\z|[^0-9]", "")
    return key_from_digits(digits)


def _part_digits(c: Column | str, width: int, last: bool) -> Column:
    """Digits that one zero-filled key part contributes to the concatenated key."""
    s = strip_ws(drop_float_suffix(F.coalesce(col_of(c), F.lit("nan"))))
    zeros = F.repeat(F.lit("0"), F.greatest(F.lit(width) - F.length(s), F.lit(0)))
    # The concatenation's trailing ".0" (removed by the key rule) can only come from the last part.
    pattern = "\\.0\\z|[^0-9]" if last else "[^0-9]"
    return F.concat(zeros, F.regexp_replace(s, pattern, ""))


def key_from_parts(borough: Column | str, block: Column | str, lot: Column | str) -> Column:
    """Canonical key from borough, block and lot texts.

    Each part drops one ``.0``, is stripped and zero-padded to 1, 5 and 4
    characters (never truncated, zeros after a sign); the concatenation then
    follows :func:`canonical_key`. A missing part is read as the text ``nan``,
    whose letters vanish, so the other digits shift; a text borough such as
    ``MN`` loses its letters and the key starts with 0. Zero-filling only adds
    zeros in front of the part's digits, so the key is built from each part's
    padding and digits directly.
    """
    return key_from_digits(
        F.concat(_part_digits(borough, 1, False), _part_digits(block, 5, False), _part_digits(lot, 4, True))
    )
