"""Encoding and packing against the tokenizers library and exact accounting."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from text_rows import documents, folder
from tokenizers import Tokenizer

import corpus_pipeline
from tickframe.llm import bpe, jobs, packing

ODD_TEXTS = [
    None, "", " \n\t", "a", "<|endoftext|> don't IT'S <|startoftext|>", "É́ áb ΑΣ ς İstanbul 漢字12", "x\x00y \x7f\xa0z \x85q\x1cw ½²ªº",
    "'ll've''d", "</w> a</w>", "ǅ ß ẞ", "a" * 20_000, "ab1!" * 5_000, "naïve line", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_file())


@pytest.fixture(scope="module")
def coder():
    return bpe.BoundaryEncoder(bpe.tokenizer_file(), bpe.ids_to_bytes, b"".join)


def encoded(coder, text):
    return np.frombuffer(b"".join(next(coder.parts([text]))), "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60) | st.text("ab'stl éñ1²<|>.", max_size=60))
def test_encoder_equals_library(library, coder, text):
    assert encoded(coder, text) == library.encode(text, add_special_tokens=False).ids


def test_encoder_forgets_without_harm(library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    coder = bpe.BoundaryEncoder(bpe.tokenizer_file(), bpe.ids_to_bytes, b"".join)
    for text in ["one two three four five six", "seven one, eight two", "ΑΣ one ΑΣ two", "six five"]:
        assert encoded(coder, text) == library.encode(text, add_special_tokens=False).ids


def test_encoder_forgets_only_between_calls(library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    coder = bpe.BoundaryEncoder(bpe.tokenizer_file(), bpe.ids_to_bytes, b"".join)
    for texts in (["one two three four", "漢字 😀 five", "six seven, one"], ["😀 eight", "nine ten two", "a\xa0b", "ten eleven"]):
        for text, parts in zip(texts, coder.parts(texts), strict=True):
            assert np.frombuffer(b"".join(parts), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_some_pairs_are_certain_cuts(coder):
    assert not coder.joined.all() and coder.joined[ord("t"), ord("h")]


def test_encode_rows(spark, library):
    rows = list(enumerate(ODD_TEXTS)) + [(3, "a"), (None, "no id")]
    got = sorted(bpe.encode(documents(spark, rows)).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    assert len(got) == len(want)
    for row, (key, text) in zip(got, want, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row.doc_id, row.ids, row.decoded) == (key, ids, library.decode(ids, skip_special_tokens=False))
    assert bpe.encode(documents(spark, [])).count() == 0


def test_token_digests(spark, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(folder("sf0.001") + "/documents.parquet").collect()}
    got = jobs.token_digests(spark, folder("sf0.001")).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def laid_out(rows, capacity):
    """Check that sequences are gapless and within capacity; return their number."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(0, 40), max_size=25))
def test_plan_places_every_piece_once(counts):
    used, seen = {}, dict.fromkeys(counts, 0)
    for size, first, last, each, sequence, offset in packing.plan(counts, 60).tolist():
        assert first == seen[size]
        seen[size] = last
        for rank in range(last - first):
            used.setdefault(sequence + rank // each, []).append((offset + rank % each * size, size))
    assert seen == counts
    for parts in used.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 60
        assert sum(3 * size > 60 for _, size in parts) <= 2


def test_pack_rows(spark, library):
    rows = list(enumerate(ODD_TEXTS)) + [(3, "a"), (None, "no id")]
    got = packing.pack(documents(spark, rows), capacity=64, with_ids=True).collect()
    laid_out(got, 64)
    whole = {}
    for r in sorted(got, key=lambda r: r.piece):
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length * 4 == len(r.ids)
        whole.setdefault(r.doc_id, []).append(r)
    for key, text in enumerate(ODD_TEXTS):
        if key == 3:
            continue
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(bytes(r.ids) for r in whole[key]) == np.array(ids, "<u4").tobytes()
        assert [r.start for r in whole[key]] == list(range(0, len(ids), 64))
    assert len(whole[3]) == 2 and packing.pack(documents(spark, [])).count() == 0


def test_packed_documents_hold_their_ids(spark, library):
    got = corpus_pipeline.pack_sequences(spark, documents(spark, [(1, "one two")]), "").collect()
    assert bytes(got[0].ids) == np.array([*library.encode("one two", add_special_tokens=False).ids, 1], "<u4").tobytes()


def test_packed_sequences_are_nearly_full(spark):
    got = jobs.packed_sequences(spark, folder("sf0.01")).collect()
    bins, tokens = laid_out(got, 4096), sum(r.length for r in got)
    assert bins <= 1.01 * tokens / 4096 + 1


def test_unsuitable_vocabulary_is_refused():
    with pytest.raises((ValueError, KeyError)):
        bpe.BoundaryEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), bpe.ids_to_bytes, b"".join)
