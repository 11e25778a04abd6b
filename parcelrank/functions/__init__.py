"""Column expressions of the scoring job (all Spark built-ins, no Python UDFs)."""

from parcelrank.functions.keys import canonical_key, drop_float_suffix, key_from_digits, key_from_parts, zero_fill
from parcelrank.functions.text import (
    WHITESPACE_CHARS,
    WHITESPACE_CLASS,
    clean_text,
    collapse_ws,
    is_informative,
    normalize_name,
    null_tokens_to_null,
    strip_ws,
)
from parcelrank.functions.values import clean_zip, is_code, round_half_even, to_number

__all__ = [
    "WHITESPACE_CHARS",
    "WHITESPACE_CLASS",
    "canonical_key",
    "clean_text",
    "clean_zip",
    "collapse_ws",
    "drop_float_suffix",
    "is_code",
    "is_informative",
    "key_from_digits",
    "key_from_parts",
    "normalize_name",
    "null_tokens_to_null",
    "round_half_even",
    "strip_ws",
    "to_number",
    "zero_fill",
]
