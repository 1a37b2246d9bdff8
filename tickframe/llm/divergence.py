"""Quality rules: repetition counts, and divergence of a document from how its language is written.

Each document's histograms of character classes and of common words are
compared with those of the languages by Jensen-Shannon distance. The
references are the totals over all documents of a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._shipping import ship_by_value
from tickframe.llm.memory import returns_memory

#: Common function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it was as with be by on not are this have from or an at a "
    "der die und das von den mit sich des auf für ist im dem nicht ein eine als auch es zu "
    "le la les de et un une que dans qui par pour sur pas plus ce il est au avec "
    "el los las y en del se con no su al lo como más por para o"
).split()
#: Character classes: lower and upper case, digits, white space, sentence marks, other ASCII, letters beyond ASCII.
CLASSES = 7
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
WINDOW = 8


def class_table() -> np.ndarray:
    """Class of each UTF-8 byte; bytes that continue a character have the extra class at the end."""
    table = np.full(256, 5)
    table[ord("a"):ord("z") + 1], table[ord("A"):ord("Z") + 1], table[ord("0"):ord("9") + 1] = 0, 1, 2
    table[[*WHITE.encode()]], table[[*b".,;:'\"?-()"]] = 3, 4
    table[0xC0:], table[0x80:0xC0] = 6, CLASSES
    return table


def histograms(raw: bytes, words: list[bytes], table: np.ndarray, common: dict[bytes, int]) -> np.ndarray:
    """Counts of the character classes, then of the common words and of all other words."""
    chars = np.bincount(table[np.frombuffer(raw, np.uint8)], minlength=CLASSES + 1)[:CLASSES]
    other = len(common)
    kinds = np.fromiter([common.get(w, other) for w in words], np.int64, len(words))
    return np.concatenate([chars, np.bincount(kinds, minlength=other + 1)])


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of eight words that occurs more than once, the first time included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        runs = (runs ^ h[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(30)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[which] > 1)
    cover = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(cover) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    return len(lines) - len(set(lines))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of one distribution from each row of others."""
    m = (a + b) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(a > 0, a * np.log2(a / m), 0) + np.where(b > 0, b * np.log2(b / m), 0)
    return np.sqrt(np.maximum(parts.sum(axis=-1), 0) / 2)


def any_script(classes: np.ndarray) -> np.ndarray:
    """Shares of the character classes with all letters in one, so that texts of any script compare."""
    return np.concatenate([classes[..., [0]] + classes[..., [1]] + classes[..., [6]], classes[..., 2:6]], axis=-1)


def references(docs: DataFrame, least_share: float = 0.01, least_words: int = 5000) -> tuple[np.ndarray, set[str | None]]:
    """Histogram totals of languages as distributions, and the names of these languages.

    A language needs enough words for a stable histogram, or that share of all words in a small table.
    """

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, common, total = class_table(), {w.encode(): k for k, w in enumerate(COMMON_WORDS)}, {}
        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text"), strict=True):
                raw = (text.as_py() or "").encode()
                total[lang] = total.get(lang, 0) + histograms(raw, raw.split(), table, common)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.list_(pa.int64()))], ["lang", "n"])

    rows = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(run, "lang string, n array<long>")
    width = CLASSES + len(COMMON_WORDS) + 1
    sums = rows.groupBy("lang").agg(F.array(*(F.sum(F.col("n")[k]) for k in range(width))).alias("n"))
    words = F.aggregate(F.slice("n", CLASSES + 1, width - CLASSES), F.lit(0).cast("long"), lambda a, x: a + x)
    sums = sums.select("lang", "n", words.alias("words"))
    whole = sums.agg(F.sum("words")).first()[0] or 0
    # A row for each language.
    kept = sums.where((F.col("words") >= min(least_words, least_share * whole)) & (F.col("words") > 0)).orderBy("lang").collect()
    n = np.array([r["n"] for r in kept], float).reshape(-1, width)
    shares = np.hstack([x / x.sum(axis=1, keepdims=True) for x in (n[:, :CLASSES], n[:, CLASSES:])]) if len(n) else n
    return shares, {r["lang"] for r in kept}


def quality(docs: DataFrame, most_chars: float = 0.27, most_words: float = 0.2, least_words: int = 20) -> DataFrame:
    """Judge every document by its counts and by its distance from the nearest language.

    ``docs`` needs doc_id, text and lang; other columns are left out. Returns
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short, or too much of it repeated), kept, char_distance
    and word_distance. Texts under ``least_words`` words are too short to
    compare. As short texts differ from any reference by chance, the limit of
    the word distance rises by one over the root of the number of words.
    A null text counts as empty. The nearest reference decides whatever
    language the row names, so a null or wrong one does no harm. Where a row
    names a language with too few words to tell how it is written, its common
    words say nothing; the text is then held against the others by how much of it
    is letters, digits, white space and marks.
    """
    known, languages = references(docs)

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, common = class_table(), {w.encode(): k for k, w in enumerate(COMMON_WORDS)}
        for b in batches:
            rows = []
            for key, lang, text in zip(b.column("doc_id").to_pylist(), b.column("lang").to_pylist(), b.column("text"), strict=True):
                text = text.as_py() or ""
                raw = text.encode()
                words = raw.split()
                n = len(words)
                repeats = repeated_words(words)
                failed = n < least_words or 100 * repeats > 30 * n
                chars = far = 0.0
                if n >= least_words and len(known):
                    h = histograms(raw, words, table, common)
                    c, w = h[:CLASSES] / max(1, h[:CLASSES].sum()), h[CLASSES:] / n
                    by_chars, by_words = distance(c, known[:, :CLASSES]), distance(w, known[:, CLASSES:])
                    best = np.argmin(by_chars + by_words)
                    chars, far = float(by_chars[best]), float(by_words[best])
                    if lang is not None and lang not in languages and far > most_words + n**-0.5:
                        chars, far = float(distance(any_script(c), any_script(known[:, :CLASSES])).min()), 0.0
                rows.append((key, n, len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
                             repeated_lines(text), repeats, failed,
                             not failed and chars <= most_chars and far <= most_words + n**-0.5,
                             chars, far))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, char_distance double, word_distance double")
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64()] * 2
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(run, schema)


ship_by_value(__name__)
