"""Toxic documents by multiple-instance learning.

Labels say only that a document is toxic, not where. Each sentence gets a
probability from the words and word parts in it; the document's is their
noisy-or: one minus the chance that every sentence is clean. Fitting that to the
document labels teaches the sentence scores, which then locate the offence.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._shipping import ship_by_value
from tickframe.llm.memory import returns_memory

LETTERS = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
PIECE = re.compile(r"[^\W\d_]+|[.!?\n]+")
REMEMBERED = 500_000


def word_parts(word: str) -> set[str]:
    """The word with its borders marked, and its runs of 4 to 6 signs."""
    w = f"<{word}>"
    return {w, *(w[i:i + n] for n in (4, 5, 6) for i in range(len(w) - n + 1))}


def bags(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, the text of each sentence, and each sentence's distinct words as pairs of numbers.

    A text without sentences counts as an empty one. Numbers take a tenth of the memory of the words.
    """
    number: dict[str, int] = {}
    doc, sentence, word = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for s in SENTENCE.findall(text) or [""]:
            bag = {number.setdefault(w, len(number)) for w in LETTERS.findall(s.lower())}
            sentence.extend([len(doc)] * len(bag))
            word.extend(bag)
            doc.append(d)
    return list(number), *(np.array(x, np.int64) for x in (doc, sentence, word))


def surprise(ones: int, zeros: int, share: float) -> float:
    """Twice the log-likelihood ratio of a part's toxic documents against the share of all documents."""
    own = ones / (ones + zeros)
    return 2 * (ones * np.log(own / share) + (zeros * np.log((1 - own) / (1 - share)) if zeros else 0))


def train(texts: list[str], toxic: np.ndarray, most_features: int = 20_000, steps: int = 300) -> dict[str, float]:
    """Weights of word parts, and under the empty string the weight that every sentence has."""
    words, doc, sentence, word = bags(texts)
    owner, seen = np.divmod(np.unique(doc[sentence] * len(words) + word), max(1, len(words)))
    in_toxic, in_clean = (np.bincount(seen[toxic[owner] == y], minlength=len(words)).tolist() for y in (True, False))
    n1, n0 = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    ones, zeros = Counter(), Counter()
    for w, n in zip(words, in_toxic, strict=True):
        if n:
            for p in word_parts(w):
                ones[p] += n
    for w, n in zip(words, in_clean, strict=True):
        if n:
            for p in word_parts(w):
                if p in ones:
                    zeros[p] += n
    # Parts that stand out in toxic documents: at least three of them, and five times as often as elsewhere.
    odds = {p: np.log((n / n1) / ((zeros[p] + 0.5) / n0)) for p, n in ones.items() if n >= 3}
    # Among so many parts some stand out by chance; the likelihood ratio has to exceed what the best of them would reach.
    best = sorted((p for p, x in odds.items() if x > np.log(5) and surprise(ones[p], zeros[p], n1 / (n1 + n0)) > 2 * np.log(len(ones))),
                  key=lambda p: (-ones[p] * odds[p], p))[:most_features]
    index = {p: k for k, p in enumerate(best)}

    held = [[index[p] for p in word_parts(w) if p in index] if n else [] for w, n in zip(words, in_toxic, strict=True)]
    size = np.array([len(h) for h in held], np.int64)
    start, flat = np.cumsum(size) - size, np.array([f for h in held for f in h], np.int64)
    each = size[word]
    within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    pairs = np.repeat(sentence, each) * max(1, len(best)) + flat[np.repeat(start[word], each) + within]
    sentence, feature = np.divmod(np.unique(pairs), max(1, len(best)))
    count = len(doc)
    y, weight = toxic.astype(float), np.where(toxic, 0.5 / n1, 0.5 / n0)
    theta, bias = np.zeros(len(best)), -6.0
    size, size_bias = np.full(len(best), 1e-8), 1e-8
    theta += 0.2
    for _ in range(steps):
        z = bias + np.bincount(sentence, theta[feature], count)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
        # The slope of the log-likelihood by a sentence's logit is p * (y - P) / P, P being the document's probability.
        slope = p * (weight * (y - (1 - clean)) / np.maximum(1 - clean, 1e-9))[doc]
        g = np.bincount(feature, slope[sentence], len(best)) - 1e-5 * theta
        size += g * g
        size_bias += slope.sum() ** 2
        theta = np.maximum(0, theta + 0.1 * g / np.sqrt(size))
        bias = min(-5.0, bias + 0.1 * slope.sum() / np.sqrt(size_bias))
    return {"": float(bias)} | {p: float(t) for p, t in zip(best, theta, strict=True) if t > 1e-3}


class TextScorer(dict):
    """Scores texts by the sentences and distinct word parts that training sees.

    Holds the known parts of each word, None for most words, and for a sentence end an empty tuple.
    """

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights, self.bias = weights, weights[""]

    def __missing__(self, word: str) -> tuple[str, ...] | None:
        if len(self) > REMEMBERED:
            self.clear()
        known = tuple(p for p in word_parts(word) if p in self.weights) if word[0] not in ".!?\n" else ()
        self[word] = out = known if known or word[0] in ".!?\n" else None
        return out

    def toxicity(self, text: str) -> float:
        """Noisy-or of the sentences, beyond what sentences without any known part would give."""
        clean, parts = 0.0, set()
        for found in [*map(self.__getitem__, PIECE.findall(text.lower())), ()]:
            if found:
                parts.update(found)
            elif found is not None and parts:
                z = self.bias + sum(map(self.weights.__getitem__, sorted(parts)))
                clean += np.logaddexp(0, self.bias) - np.logaddexp(0, z)
                parts = set()
        return float(-np.expm1(clean))


def fit(docs: DataFrame, labels: DataFrame, most_docs: int = 3000) -> dict[str, float]:
    """Learn from at most ``most_docs`` toxic and as many clean documents.

    ``labels`` has doc_id and toxic (0 or 1); null labels are left out, and a
    document with both labels counts as toxic. With no toxic or no clean
    documents to learn from, nothing is predicted toxic.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic").orderBy(order, "doc_id").limit(most_docs).union(
        known.where("not toxic").orderBy(order, "doc_id").limit(most_docs))

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("doc_id", "text", "toxic")), strict=True)),
                      key=lambda r: (r[0], r[1] or ""))
        toxic = np.array([r[2] for r in rows], bool)
        weights = train([r[1] or "" for r in rows], toxic) if toxic.any() and not toxic.all() else {"": -30.0}
        yield pa.RecordBatch.from_arrays([pa.array(list(weights)), pa.array(list(weights.values()))], ["part", "weight"])

    # 2 * most_docs rows at most: small enough to send to every task, and to learn from in one.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).repartition(1)
    return {"": -30.0} | {r[0]: r[1] for r in sample.mapInArrow(run, "part string, weight double").collect()}


def score(docs: DataFrame, weights: dict[str, float], threshold: float = 0.7) -> DataFrame:
    """Add toxicity (0 to 1) and offending, the sentences that reach the threshold on their own, to every row.

    Only the text is looked at; a null one counts as empty. Columns of these
    names are replaced.
    """
    docs = docs.drop("toxicity", "offending")
    names = docs.columns

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(weights)
        for b in batches:
            whole, where = [], []
            for text in b.column("text"):
                text = text.as_py() or ""
                whole.append(scorer.toxicity(text))
                where.append([s.strip() for s in SENTENCE.findall(text) if scorer.toxicity(s) >= threshold] if whole[-1] >= threshold else [])
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in names), pa.array(whole, pa.float64()), pa.array(where, pa.list_(pa.string()))],
                [*names, "toxicity", "offending"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{columns}, toxicity double, offending array<string>")


def without_toxic(docs: DataFrame, weights: dict[str, float], threshold: float = 0.7) -> DataFrame:
    """The rows, unchanged, whose toxicity is below the threshold."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(weights)
        for b in batches:
            yield b.filter(pa.array([scorer.toxicity(text.as_py() or "") < threshold for text in b.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


ship_by_value(__name__)
