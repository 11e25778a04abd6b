"""Aligning page trees: against a plain version of simple tree matching, and on made-up pages of one host."""

from __future__ import annotations

import random
from functools import lru_cache

from parcelrank.llm import page_text


def _nested(codes: list[int]) -> tuple:
    path = [[]]
    for c in codes:
        if c > 0:
            path.append([c])
        elif c < 0:
            path[-1].append(c)
        else:
            block = tuple(path.pop())
            path[-1].append(block)
    return tuple(path[0])


@lru_cache(None)
def _most_equal_texts(a: tuple, b: tuple) -> int:
    """The best alignment of two sibling lists, tried node by node."""
    if not a or not b:
        return 0
    best = max(_most_equal_texts(a[1:], b), _most_equal_texts(a, b[1:]))
    x, y = a[0], b[0]
    if isinstance(x, int) or isinstance(y, int):
        inner = int(x == y) if x == y else None
    else:
        inner = _most_equal_texts(x[1:], y[1:]) if x[0] == y[0] else None
    return best if inner is None else max(best, inner + _most_equal_texts(a[1:], b[1:]))


def _random_page(rng: random.Random, depth: int = 3) -> str:
    parts = []
    for _ in range(rng.randint(0, 5)):
        if depth and rng.random() < 0.6:
            tag = rng.choice(["div", "section", "div class=x"])
            parts.append(f"<{tag}>{_random_page(rng, depth - 1)}</{tag.split()[0]}>")
        else:
            parts.append(f"<p>{rng.choice('abcd')}</p>")
    return "".join(parts)


def test_matching_equals_plain_version():
    rng = random.Random(5)
    for _ in range(300):
        pages = [page_text.parse(_random_page(rng)) for _ in range(2)]
        a, b = (page_text.tree_codes(*p) for p in pages)
        pairs = page_text.match_trees(a, b)
        assert len(pairs) == _most_equal_texts(_nested(a), _nested(b))
        assert len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)
        assert all(pages[0][1][i][0] == pages[1][1][j][0] for i, j in pairs)
        assert sorted(i for i, _ in pairs) == [i for i, _ in sorted(pairs, key=lambda p: p[1])]


def test_odd_trees():
    assert page_text.tree_codes(*page_text.parse(None)) == []
    deep = page_text.tree_codes(*page_text.parse("<div>" * 5000 + "text" + "<div>" * 9))
    assert page_text.match_trees(deep, deep) == [(0, 0)]
    many = page_text.tree_codes(*page_text.parse("<li>same" * 20_000))
    assert len(page_text.match_trees(many, many[:-9])) > 19_990


def _texts(spark, pages: list[tuple[int | None, str | None]]) -> list[tuple]:
    rows = [(i, "http://shop.example/", p) for i, p in pages]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return sorted(((r.page_id, r.text) for r in got), key=str)


def test_template_is_learnt_from_two_pages_and_shifted_places(spark):
    pages = [(i, f"<p>We ship worldwide</p><p>Story {i}</p><p>Call us</p>") for i in range(2)]
    assert _texts(spark, pages) == [(0, "Story 0"), (1, "Story 1")]
    # Some pages have a notice before the rest, and one is odd.
    pages = [(i, "<p>Sale ends soon" * (i % 3 == 0) + f"<p>We ship worldwide<p>Story {i}<p>More {i}<p>Call us") for i in range(9)]
    got = dict(_texts(spark, [*pages, (9, "<p>Page not found")]))
    assert all(got[i] == f"Story {i}\nMore {i}" for i in range(9) if i % 3)
    assert got[9] == "Page not found"


def test_repeated_rows_and_null_ids_keep_their_own_texts(spark):
    pages = [(1, "<p>Home<p>a"), (1, "<p>Home<p>a"), (1, "<p>Home<p>b"), (None, "<p>Home<p>c"), (None, None)]
    assert _texts(spark, pages) == sorted([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "")], key=str)
    assert _texts(spark, []) == []


def test_constant_tree_keeps_only_given_texts():
    page = "<div><p>Home</p><p>a</p></div><section><p>b</p></section>"
    kept = page_text.tree_codes(*page_text.parse("<div><p>Home</p></div>"))
    assert page_text.constant_tree(page_text.tree_codes(*page_text.parse(page)), {0}) == kept
