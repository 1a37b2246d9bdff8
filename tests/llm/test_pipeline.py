"""The pipeline on a small made-up corpus, stage by stage and as a whole."""

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F
from text_rows import documents, words
from tokenizers import Tokenizer

from tickframe.llm import bpe

LETTERS = str.maketrans("0123456789", "abcdefghij")


def corpus(spark):
    """Prose, toxic texts with a made-up insult, shared lines, near copies and a made-up address."""
    prose = {i: " ".join(words(60, i)).translate(LETTERS) + "." for i in range(240)}
    rows = {i: t + (" You blorgish fool." if i % 6 == 0 else "") for i, t in prose.items()}
    for i in (1, 2, 3, 4):
        rows[i] += "\nThis line stands in several documents"
    rows[301] = rows[7] + " and more"
    rows[5] += "\nwrite to made.up@example.org today"
    table = [*rows.items(), (400, None), (401, ""), (402, "short"), (8, rows[8])]
    clashing = {c: F.lit("x") for c in ("spans", "revealing", "toxicity", "n_lines", "shared_lines", "ids", "Kept")}
    return documents(spark, table).withColumns(clashing), rows


def test_stages(spark, tmp_path):
    docs, rows = corpus(spark)
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 6 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    stages, toxic = dict(corpus_pipeline.STAGES), {i for i in range(240) if i % 6 == 0}

    clean = stages["toxicity"](spark, docs, folder)
    assert clean.schema == docs.schema
    assert sorted(r.doc_id for r in clean.collect()) == sorted([*(set(rows) - toxic), 400, 401, 402, 8])

    left = stages["line dedup"](spark, clean, folder)
    assert left.columns == docs.columns
    held = {r.doc_id: r for r in left.collect()}
    assert [i for i in held if "several documents" in held[i].text] == [4] and held[400].text == "" and held[1].spans == "x"
    assert all(r.n_chars == len(r.text) for r in held.values())

    single = stages["near-duplicates"](spark, left, folder)
    assert single.columns == docs.columns
    assert {r.doc_id for r in single.collect()} == set(held) - {301}

    hidden = stages["personal data"](spark, single, folder)
    assert hidden.columns == docs.columns
    texts = {r.doc_id: r.text for r in hidden.collect()}
    assert texts[5].endswith("write to [email] today") and texts[7] == rows[7]

    packed = stages["packing"](spark, hidden, folder).collect()
    library = Tokenizer.from_file(bpe.tokenizer_file())
    for r in packed:
        assert bytes(r.ids) == np.array([*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1], "<u4").tobytes()
    whole = corpus_pipeline.run(spark, folder).collect()
    assert sorted((r.doc_id, r.ids_crc32) for r in whole) == sorted((r.doc_id, r.ids_crc32) for r in packed)


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
