"""Text cleaning expressions: missing-value tokens, whitespace, names.

All functions map Columns to Columns built from Spark built-ins, so they stay
inside whole-stage code generation. Each input is referenced at most twice,
so nesting the functions keeps expressions linear in size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelrank.config import NULL_TOKENS

# Every character Python's str.isspace() accepts (the whitespace str.strip()
# removes): tab..carriage return, the 0x1C-0x1F separators, space, next line,
# no-break space and the other Unicode space separators up to U+3000.
WHITESPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(ch):X}}}" for ch in WHITESPACE_CHARS) + "]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the value is exactly one of the missing-value tokens."""
    c = col_of(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Spark's trim only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str, missing: str = "nan") -> Column:
    """Missing becomes the text ``missing``; surrounding whitespace is removed."""
    return strip_ws(F.coalesce(col_of(c), F.lit(missing)))


def collapse_ws(c: Column | str) -> Column:
    """Strip, then turn each inner whitespace run into one ASCII space."""
    return F.regexp_replace(strip_ws(c), f"{WHITESPACE_CLASS}+", " ")


def normalize_name(c: Column | str, missing: str = "nan") -> Column:
    """Manager grouping key: clean_text, then whitespace runs collapse to one space.

    Case, punctuation and accents are kept, so only whitespace variants merge.
    """
    return collapse_ws(clean_text(c, missing))


def is_informative(c: Column | str, placeholders: Iterable[str] = ("nan", "none")) -> Column:
    """True for a stripped value that is non-empty and not a placeholder word in any case."""
    s = F.lower(strip_ws(col_of(c)))
    return F.coalesce((s != "") & ~s.isin(list(placeholders)), F.lit(False))
