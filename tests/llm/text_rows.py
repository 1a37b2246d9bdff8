"""Helpers for tests of the text operators: tables built row by row, and rows keyed by their id."""

from __future__ import annotations

import os
import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """A documents table of (doc_id, text) rows."""
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], DOCUMENTS)


def folder(name):
    """Path of one of the shared test-data folders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def words(n, seed, vocabulary=4000):
    """Made-up prose of n words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def union_find(links):
    """Smallest reachable id of each linked id."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}
