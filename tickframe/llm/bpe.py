"""Byte-pair encoding by forced boundaries.

Two neighbouring bytes that never stand together inside any token of the
vocabulary can never be merged. Such a pair therefore marks a certain cut: the
fragments on both sides are encoded on their own and their ids concatenated.
Short fragments repeat a lot, so each task keeps what it has encoded.
"""

from __future__ import annotations

import gc
import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tickframe._shipping import ship_by_value
from tickframe.llm.memory import returns_memory

#: Characters on which Python and the tokenizer's own normaliser and splitter agree; other texts go through the latter.
UNUSUAL = re.compile("[^\t-\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u012f\u0131-\u024f\u2010-\u2027\u20ac]")
#: Words remembered by a task before it starts afresh; this bounds memory, not results.
REMEMBERED = 700_000
#: Output bytes after which a batch is handed to Spark.
BATCH_BYTES = 16 << 20


def tokenizer_file(path: str | None = None) -> str:
    """The vocabulary file: the given path, or the lower-casing word vocabulary in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> list[str]:
    """The printable letter by which a byte-level vocabulary writes each byte: itself, or one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in shown}
    letters |= {b: chr(0x100 + k) for k, b in enumerate(b for b in range(256) if b not in letters)}
    return [letters[b] for b in range(256)]


class BoundaryEncoder:
    """Encodes texts with a byte-level vocabulary whose tokens end words with a suffix.

    ``render`` turns the ids of a pre-token into whatever the caller wants to
    join with ``glue`` (bytes, text); it runs once for each one remembered.
    """

    def __init__(self, path: str, render, glue):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        if spec["decoder"] or model["type"] != "BPE" or not suffix:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends and no decoder")
        whole = Tokenizer.from_file(path)
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix, cache_capacity=0)
        self.inner = models.BPE(vocab=model["vocab"], merges=merges, cache_capacity=0)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.letters = dict(enumerate(byte_letters()))
        byte = {c: b for b, c in self.letters.items()}
        #: Whether a token of the vocabulary has the second byte right after the first; if not, a cut is certain.
        self.joined = np.zeros((256, 256), bool)
        for token in model["vocab"]:
            b = [byte[c] for c in token.removesuffix(suffix)]
            self.joined[b[:-1], b[1:]] = True
        self.render, self.glue, self.known = render, glue, {}

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Encode pre-tokens, each cut at every pair of bytes that no token contains."""
        if not pieces:
            return
        raw = [p.encode() for p in pieces]
        starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
        flow = np.frombuffer(b"\n".join(raw), np.uint8)
        cuts = np.flatnonzero(~self.joined[flow[:-1], flow[1:]]) + 1
        owner = np.searchsorted(starts, cuts, "right") - 1
        inside = (cuts > starts[owner]) & (cuts < starts[owner + 1] - 1)
        certain: dict[int, list[int]] = {}
        for k, at in zip(owner[inside].tolist(), (cuts - starts[owner])[inside].tolist(), strict=True):
            certain.setdefault(k, [0]).append(at)
        last, inner, render, known = self.last.tokenize, self.inner.tokenize, self.render, self.known
        for k, piece in enumerate(pieces):
            if k not in certain and piece.isascii() and piece.isprintable():
                known[piece] = render([t.id for t in last(piece)])
                continue
            shown, cuts = raw[k].decode("latin-1").translate(self.letters), certain.get(k, [0])
            ids = [t.id for a, b in zip(cuts, cuts[1:], strict=False) for t in inner(shown[a:b])]
            known[piece] = render(ids + [t.id for t in last(shown[cuts[-1]:])])

    def _learn(self, words: set[str]) -> None:
        """Encode words that are new to this task. A pre-token is a word of its own, so both are kept together."""
        known = self.known
        split = {w: self.pattern.findall(w) for w in words if not w.isalpha()}
        fresh = {p for ps in split.values() for p in ps if p not in known}
        fresh.update(w for w in words if w not in split)
        self._learn_pieces(list(fresh))
        for w, ps in split.items():
            if len(ps) > 1:
                known[w] = self.glue([known[p] for p in ps])

    def _unusual(self, section: str) -> list:
        """Encode text prepared by the vocabulary's own normaliser and splitter."""
        byte = {c: b for b, c in self.letters.items()}
        split = [bytes(map(byte.get, p)).decode() for p, _ in
                 self.splitter.pre_tokenize_str(self.normalizer.normalize_str(section))]
        self._learn_pieces(list({p for p in split if p not in self.known}))
        return [self.known[p] for p in split]

    def parts(self, texts: list[str]) -> Iterator[list]:
        """For each text, what ``render`` makes of its words, in order. Special tokens in a text count as such.

        Words that are new are encoded together, for all the texts at once. Take
        all results of one call before the next, which may forget earlier words.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        looked_up, new = [], set()
        for text in texts:
            if "<|" in text or UNUSUAL.search(text):
                looked_up.append((text, None))
                continue
            words = text.lower().split()
            found = list(map(self.known.get, words))
            if None in found:
                new.update([w for w, f in zip(words, found, strict=True) if f is None])
                looked_up.append((words, found))
            else:
                looked_up.append((None, found))
        if new:
            self._learn(new)
        for words, found in looked_up:
            if found is None:
                yield self._sections(words)
            elif words is None:
                yield found
            else:
                yield [self.known[w] if f is None else f for w, f in zip(words, found, strict=True)]

    def _sections(self, text: str) -> list:
        out = []
        for section in self.cut_special.split(text):
            if section in self.special:
                out.append(self.render([self.special[section]]))
            else:
                out += self._unusual(section)
        return out


def ids_to_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack("<%dI" % len(ids), *ids)


def slices(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few rows."""
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Returns
    doc_id, ids (array of int) and decoded (the tokens joined by spaces, as a
    vocabulary without a decoder writes them). A null or blank text gives no
    ids and an empty string; repeated rows give repeated results.
    """

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.set_threshold(50_000)  # ids and words form no cycles
        coder = BoundaryEncoder(tokenizer_file(path), lambda ids: (ids_to_bytes(ids), " ".join(map(tokens.get, ids))),
                                lambda ps: (b"".join([p[0] for p in ps]), " ".join([p[1] for p in ps])))
        tokens = coder.tokens

        def batch():
            flat = np.frombuffer(b"".join(packed), "<i4")
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                 pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

        keys, packed, decoded, held = [], [], [], 0
        for b in (part for whole in batches for part in slices(whole)):
            texts = [t or "" for t in b.column("text").to_pylist()]
            for key, parts in zip(b.column("doc_id").to_pylist(), coder.parts(texts), strict=True):
                keys.append(key)
                packed.append(b"".join([p[0] for p in parts]))
                decoded.append(" ".join([p[1] for p in parts]))
                held += len(packed[-1]) + len(decoded[-1])
                if held > BATCH_BYTES:
                    yield batch()
                    keys, packed, decoded, held = [], [], [], 0
        if keys:
            yield batch()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


ship_by_value(__name__)
