"""Token counts in chunks against encoding each text whole."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from text_rows import documents

from tickframe.llm import token_counts

PARTS = ["a", "b", " ", "\n", "the", "ing", "é", "漢", "😀", "▁", "\x00", "=", "aaaa", "    ", "\t", "<s>", "</s>", "<unk>", "<0x0A>", "ا", "́"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=token_counts.piece_file())


@pytest.fixture(scope="module")
def counter():
    return token_counts.ChunkCounter(token_counts.piece_file())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=80).map("".join) | st.text(max_size=80), st.integers(4, 30), st.integers(1, 3))
def test_chunks_count_as_the_whole(library, counter, text, chunk, overlap):
    counter.chunk, counter.overlap = chunk, overlap
    assert counter.counts([text, "a"]) == [len(library.encode(text)), len(library.encode("a"))]


def test_rows_are_counted(spark, library):
    texts = [None, "", " ", "one two", "a" * 50_000, "=-" * 40_000, "two words " * 9_000, "漢字" * 20_000]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = documents(spark, rows).selectExpr("*", "1 as n_bytes", "2 as n_tokens")
    got = sorted(map(tuple, token_counts.count_tokens(docs, chunk=4_096).collect()), key=repr)
    assert got == sorted(((k, len((t or "").encode()), len(library.encode(t or ""))) for k, t in rows), key=repr)
    assert token_counts.count_tokens(docs.where("false")).count() == 0


def test_unsuitable_vocabulary_is_refused():
    with pytest.raises(Exception, match="(?i)pars|plain BPE"):
        token_counts.ChunkCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
