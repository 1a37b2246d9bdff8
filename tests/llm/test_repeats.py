"""Periodic runs against trying every period at every word."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from text_rows import documents

from tickframe.llm import repeats


def every_run(words):
    """All runs by their definition."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        at = 0
        while at < n - q:
            end = at
            while end < n - q and words[end] == words[end + q]:
                end += 1
            part = words[at:end + q]
            if end > at and len(part) >= max(6, 4 * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.append((at, len(part), q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


repeated = st.tuples(st.lists(st.sampled_from("abcd"), min_size=1, max_size=9), st.integers(1, 60)).map(lambda p: (p[0] * 60)[:p[1]])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(repeated, max_size=4).map(lambda parts: [w for p in parts for w in p]), max_size=4))
def test_runs_equal_every_run(texts):
    assert repeats.runs_of_texts(texts) == [every_run(t) for t in texts]


def test_long_periods_are_found():
    phrase = [f"w{i}" for i in range(2500)]
    words = ["start", *(phrase * 5), "end"]
    assert repeats.runs_of_texts([words, phrase]) == [[(1, 12_500, 2500)], []]


def test_documents_are_collapsed(spark, monkeypatch):
    texts = [None, "", " \n", "a a a a a", "x a  a\na a a a y", "a b a b a b a b c c c c c c", "ha " * 5000, "one\x0btwo\xa0three", "a a a a a a"]
    rows = [*enumerate(texts), (4, texts[4]), (None, "b b b b b b b")]
    docs = documents(spark, rows).selectExpr("*", "1 as runs", "'x' as collapsed")
    got = [(r.doc_id, [tuple(s) for s in r.runs], r.collapsed) for r in repeats.periodic_runs(docs).collect()]
    want = []
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        want.append((key, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert repeats.periodic_runs(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        repeats.periodic_runs(docs, repeats=3)
