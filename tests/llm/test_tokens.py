"""The table of pieces that a tokenizing worker keeps."""

from __future__ import annotations

from parcelrank.llm.tokens import PieceIds, default_tokenizer_path


def test_pieces_that_occur_once_do_not_pile_up():
    # Made-up texts: each has 100,000 numbers of its own and one word that all share.
    ids = PieceIds(default_tokenizer_path())
    for start in range(0, 700_000, 100_000):
        text = " ".join(map(str, range(start, start + 100_000)))
        ids.of([f"shared {text}"])
    assert len(ids.ids) <= 500_001 and b"shared" in ids.ids


def test_ids_are_the_same_after_pieces_were_dropped():
    small, large = PieceIds(default_tokenizer_path(), most=4), PieceIds(default_tokenizer_path())
    for text in ("the old house", "the new roof", "the old door", "a house with the old roof", "the old house"):
        assert small.of([text, None]) == large.of([text, None])
