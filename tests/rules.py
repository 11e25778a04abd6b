"""Plain-Python statements of the text rules, used as brute-force checks of the Spark expressions."""

from __future__ import annotations

import re

from parcelrank.config import NULL_TOKENS


def tokens(v):
    return None if v in NULL_TOKENS else v


def _unfloat(s: str) -> str:
    return re.sub(r"\.0(\n?)\Z", r"\1", s)


def zfill(s: str, w: int) -> str:
    return s.zfill(w)


def canonical_key(v):
    if v is None:
        return None
    s = re.sub(r"\.0\Z", "", v.strip())
    d = re.sub(r"[^0-9]", "", s).zfill(10)
    if len(d) != 10 or d == "0000000000":
        return None
    return d


def key_from_parts(b, bl, lo):
    def part(v, w):
        return _unfloat("nan" if v is None else v).strip().zfill(w)

    return canonical_key(part(b, 1) + part(bl, 5) + part(lo, 4))


def clean_zip(v):
    s = _unfloat("nan" if v is None else v).strip()
    if s.lower() in ("nan", "none"):
        s = ""
    return s.zfill(5)


def to_number(v):
    if v is None:
        return None
    s = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def clean_text(v):
    return ("nan" if v is None else v).strip()


def normalize_name(v):
    return re.sub(r"\s+", " ", clean_text(v))
