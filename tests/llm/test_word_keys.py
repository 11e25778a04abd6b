"""Keys of words, computed for many texts at once, against plain splitting."""

import numpy as np

from parcelrank.llm import lm_score


def test_keys_tell_words_apart_like_plain_splitting():
    texts = [b"", b" \t", b"a b", b"ba ab\x0bb\x1ca  a", "é x y".encode(), b"a" * 5000 + b" " + b"a" * 4999, *(b"w%d" % i for i in range(3000))]
    keys, starts = lm_score._words(texts)
    words = [w for t in texts for w in (*t.split(), b"")]
    assert len(set(zip(words, keys.tolist()))) == len(set(words)) == len(set(keys.tolist()))
    assert len(keys) == len(words) and (keys < 0).all()
    assert starts.tolist() == np.cumsum([0, *(len(t.split()) + 1 for t in texts)])[:-1].tolist()
