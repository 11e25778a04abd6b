"""Token ids of texts, by a tokenizer that drops white space.

Such a tokenizer never joins characters across white space, so a text's ids are
the ids of its space-separated pieces one after another, and each distinct piece
has to be tokenized only once. It must also ignore case, as ASCII letters are
lower-cased first. ``word_bpe_49k.json`` is of this kind.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def default_tokenizer_path() -> str:
    """The packing tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class PieceIds:
    """Tokenizes texts; remembers the ids of each piece. When it holds too many, it keeps those that have come again.

    Most pieces of a corpus occur once, and a worker keeps what it holds while it does other work.
    """

    def __init__(self, tokenizer_path: str, most: int = 400_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.ids: dict[bytes, bytes] = {}
        self.again: set[bytes] = set()
        self.most = most

    def of(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty.

        A text that spells out a special token has that token's id there, as with a
        plain call of the tokenizer. Such texts are rare and tokenized as a whole.
        """
        cut = [(t or "").encode().lower().split() for t in texts]
        if len(self.ids) > self.most:
            kept = self.again if len(self.again) < self.most // 2 else ()
            self.ids, self.again = {p: self.ids[p] for p in kept}, set()
        pieces = set().union(*cut)
        new = list(pieces.difference(self.ids))
        self.again |= pieces.difference(new)
        self.tokenizer.encode_special_tokens = True  # what is no special token in its text is none in lower case either
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
        self.ids.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(new, encoded))
        self.tokenizer.encode_special_tokens = False
        return [
            self._whole(text) if text and any(s in text for s in self.special) else b"".join(map(self.ids.__getitem__, pieces))
            for text, pieces in zip(texts, cut)
        ]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def piece_ids(tokenizer_path: str) -> PieceIds:
    """The tokenizer of this Python worker; later tasks of the worker find the pieces that it has learnt."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
    return PieceIds(tokenizer_path)
