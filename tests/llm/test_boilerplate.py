"""Boilerplate lines against counting in plain Python, on made-up pages."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeforge.llm import boilerplate


def pages_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, _repeated string, host string, hits int, t int")


def texts_of(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def joined(words):
    return " ".join(words)


def test_equals_counting_pages_by_line(spark):
    random = np.random.default_rng(1)
    write = lambda: joined(f"w{k}" for k in random.integers(0, 9000, 9))
    shared = [write() for _ in range(12)]
    rows = []
    for i in range(900):
        lines = [write() for _ in range(6)] + [s for k, s in enumerate(shared) if random.random() < k / 100]
        random.shuffle(lines)
        rows.append((i, "\n".join([*lines, " "]), [None, "a", "b"][i % 3], "x", "y", 1, 2))
    rows += rows[:40]
    pages, found = defaultdict(set), defaultdict(Counter)
    for _, text, host, *_ in rows:
        if text not in pages[host]:
            pages[host].add(text)
            found[host].update({line.strip() for line in text.split("\n")} - {""})
    keep = lambda host, line: not (found[host][line.strip()] >= 5 and found[host][line.strip()] > 0.05 * len(pages[host]))
    out = boilerplate.drop_boilerplate(pages_of(spark, rows), max_ratio=0.05)
    assert out.columns == ["doc_id", "text", "source", "_repeated", "host", "hits", "t", "dropped_lines"]
    want = [(r[0], "\n".join(x for x in r[1].split("\n") if keep(r[2], x)), *r[2:]) for r in rows]
    assert sorted((tuple(r)[:-1] for r in out.collect()), key=str) == sorted(want, key=str)
    assert sum(r["dropped_lines"] for r in out.collect()) > 200


@pytest.mark.parametrize("equal, own", [(12, 3), (20, 2), (8, 4)])
def test_template_pages_lose_their_template(spark, equal, own):
    random = np.random.default_rng(equal)
    write = lambda: joined(f"w{k}" for k in random.integers(0, 5000, 12))
    template, texts = [write() for _ in range(equal)], ["\n".join(write() for _ in range(own)) for _ in range(200)]
    rows = [(i, "\n".join(template) + "\n" + t, "a", None, None, None, None) for i, t in enumerate(texts)]
    assert texts_of(boilerplate.drop_boilerplate(pages_of(spark, rows))) == dict(enumerate(texts))


def test_long_near_copies_keep_their_text(spark):
    """A third of the pages are a long document with one changed word."""
    random = np.random.default_rng(2)
    write = lambda lines: [[f"w{k}" for k in random.integers(0, 5000, 12)] for _ in range(lines)]
    base, texts = write(60), []
    for i in range(240):
        page = [list(line) for line in base] if i % 3 == 0 else write(10)
        page[random.integers(len(page))][random.integers(12)] = f"new{i}"
        texts.append("\n".join(map(joined, page)))
    rows = [(i, f"{t}\nAll rights reserved", "a", None, None, None, None) for i, t in enumerate(texts)]
    assert texts_of(boilerplate.drop_boilerplate(pages_of(spark, rows))) == dict(enumerate(texts))


def test_long_lists_are_spread(spark, monkeypatch):
    rows = [(i, f"page {i}\nmenu", "a", None, None, None, None) for i in range(30)] + [(99, None, None, None, None, None, None)]
    want = texts_of(boilerplate.drop_boilerplate(pages_of(spark, rows)))
    monkeypatch.setattr(boilerplate, "MOST_SENT", 0)
    assert texts_of(boilerplate.drop_boilerplate(pages_of(spark, rows))) == want == {i: f"page {i}" for i in range(30)} | {99: None}
