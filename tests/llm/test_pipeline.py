"""The pipeline's stages keep the documents' columns and clean documents."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_on_small_documents(spark, sf_dir):
    # Texts made up for this test; some columns have names that the operators use themselves.
    clean = "A quiet morning by the river where nobody had to hurry anywhere at all"
    rows = [(1, clean, "en", 1, "q"), (2, None, None, 1, "q"), (3, clean + " today", "en", 1, "q"), (4, clean, "en", 1, "q"), (None, clean, "en", 1, "q"), (5, "12 34", "en", 1, "q")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, row int, kept string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf_dir)
        assert docs.columns == columns, name
    assert (1, clean, "en", 1, "q") in {tuple(r) for r in docs.collect()}
    assert {r["doc_id"] for r in docs.collect()} <= {1, 3, 4, None}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).count() == docs.count()


def test_one_row_of_each_group_of_copies_stays(spark, sf_dir):
    # Texts made up for this test: a delivery that was loaded twice, and copies without an id.
    texts = ["A quiet morning by the river where nobody had to hurry", "Seven engineers measured the old bridge again last winter"]
    rows = [(2, texts[0]), (1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf_dir).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, texts[0]), (None, texts[1])]


def test_sequences_hold_the_documents_tokens(spark, tmp_path):
    # Texts made up for this test; all but the copy stay as they are.
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {1: "A quiet morning by the river where nobody had to hurry", 2: "Seven engineers measured the old bridge again last winter", 4: " ".join(f"word{i * i}" for i in range(3000))}
    rows = [(i, t, "en") for i, t in texts.items()] + [(3, texts[1], "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        pieces[r["doc_id"]].append((r["piece"], ids))
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
    found = {i: [x for _, ids in sorted(parts) for x in ids] for i, parts in pieces.items()}
    assert found.pop(3) == [1]  # the copy has lost its only line
    assert found == {i: [*model.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for parts in sequences.values():
        assert all(at + n == following for (at, n), (following, _) in zip(sorted(parts), sorted(parts)[1:]))


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
