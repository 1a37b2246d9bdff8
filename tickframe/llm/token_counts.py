"""Token counts of texts of any length, by overlap resynchronisation.

A very long text is encoded in overlapping chunks, so that memory doesn't grow
with its length. Byte-pair merging decides locally: a sequence of tokens is the
encoding of its text exactly if every two neighbours are the encoding of theirs.
A token that two chunks both place on the same bytes is therefore a proven
joint: the first chunk's tokens before it and the second one's from there on are
what encoding the whole text gives. Where an overlap holds no such token, it is
widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tickframe._shipping import ship_by_value
from tickframe.llm.memory import returns_memory

NORMAL, BYTE = 1, 6
BPE = 2
SPACE = "▁"


def piece_file(path: str | None = None) -> str:
    """The vocabulary file: the given path, or the word-piece vocabulary in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class ChunkCounter:
    """Counts the tokens of texts, those above ``chunk`` characters in overlapping chunks."""

    def __init__(self, path: str, chunk: int = 16_384, overlap: int = 64):
        spec = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            spec.ParseFromString(f.read())
        rules = spec.normalizer_spec
        pieces = [p for p in spec.pieces if p.type in (NORMAL, BYTE)]
        if (spec.trainer_spec.model_type != BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or any(p.type > 3 and p.type != BYTE for p in spec.pieces)
                or sum(p.type == BYTE for p in pieces) != 256):
            raise ValueError(f"{path} is not a plain BPE vocabulary with byte fallback")
        self.coder = SentencePieceProcessor(model_file=path)
        #: Bytes that each token stands for, spaces being written as the vocabulary does.
        self.widths = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in spec.pieces], np.int64)
        self.chunk, self.overlap = chunk, overlap

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        short = [t if len(t) <= self.chunk else "" for t in texts]
        return [len(ids) if len(t) <= self.chunk else self.long_count(t)
                for t, ids in zip(texts, self.coder.encode(short, num_threads=1), strict=True)]

    def long_count(self, text: str) -> int:
        """Number of tokens of a text that is encoded in chunks."""
        chunk, count = self.chunk, None
        while count is None:
            count = self._spliced(text, chunk)
            chunk *= 4  # one sign repeated over whole chunks can only be told apart by longer ones
        return count

    def _tokens(self, text: str, at: int) -> np.ndarray:
        """First byte and width of each token, as one number; the text starts at byte ``at``, after an added space."""
        widths = self.widths[self.coder.encode(text, num_threads=1)]
        return (np.cumsum(widths) - widths + at - len(SPACE.encode())) * 1024 + widths

    def _spliced(self, text: str, chunk: int) -> int | None:
        """Count by chunks of this length; none if half a chunk is too little for an overlap."""
        start, at, total = 0, 0, 0
        tokens = self._tokens(text[:chunk], 0)
        while start + chunk < len(text):
            end, overlap = start + chunk, self.overlap
            while True:
                if 2 * overlap > chunk:
                    return None
                begin = end - overlap
                there = at + len(text[start:begin].replace(" ", SPACE).encode())
                following = self._tokens(text[begin:begin + chunk], there)
                own = following[np.searchsorted(following, there * 1024):]  # without the added space
                common = own[np.isin(own, tokens[np.searchsorted(tokens, there * 1024):])]
                if len(common):
                    break
                overlap *= 2
            total += int(np.searchsorted(tokens, common[0]))
            tokens = following[np.searchsorted(following, common[0]):]
            start, at = begin, there
        return total + len(tokens)


def count_tokens(docs: DataFrame, path: str | None = None, chunk: int = 16_384) -> DataFrame:
    """Count the bytes and tokens of every text.

    ``docs`` needs doc_id and text; other columns are left out. Returns doc_id,
    n_bytes and n_tokens for every row; a null text counts as empty and
    repeated rows are counted each time. An empty table gives an empty result.
    Texts above ``chunk`` characters are encoded in chunks of that length.
    """

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkCounter(piece_file(path), chunk)
        for b in batches:
            counts = []
            for at in range(0, len(b), 64):
                counts += counter.counts([t or "" for t in b.column("text").slice(at, 64).to_pylist()])
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


ship_by_value(__name__)
