"""The corpus pipeline on a small made-up corpus, whole, and its stages on odd and empty tables."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def corpus(spark):
    """300 texts; "zog" and "vrak" stand for insults in every fifth, 100 to 119 are copies, 200 to 219 share a passage, and some rows are odd."""
    passage, texts = prose(999, 80), {}
    for i in range(300):
        texts[i] = prose(100 if 100 <= i < 120 else i, 150) + (" zog you vrak" if i % 5 == 0 and i < 100 else "")
        if 200 <= i < 220:
            texts[i] = f"{prose(i, 100)} {passage} {prose(i + 5000, 100)}"
    rows = [(i, t, "en", f"s{i % 4}") for i, t in texts.items()] + [(400, None, None, None), (401, "", "en", "s1"), (1, texts[1], "en", "s1")]
    random.Random(1).shuffle(rows)
    folder = tempfile.mkdtemp(prefix="arrears-corpus-")
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCUMENTS)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.filter("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), F.col("text").contains(" zog ").cast("int").alias("toxic")).distinct()
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def test_stages_take_effect(spark, corpus):
    folder, texts, passage = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder).checkpoint()
        assert result.columns == docs.columns
        docs, kept[name] = result, {r.doc_id: r.text for r in result.collect()}
    assert {i for i in texts if i not in kept["toxicity"]} == {i for i in range(0, 100, 5)}
    assert sorted(i for i in kept["near_duplicates"] if 100 <= i < 120) == [100]
    assert sum(passage in (t or "") for t in kept["repeated_passages"].values()) == 1
    assert set(kept["source_mix"]) <= set(kept["repeated_passages"])


def test_whole_run_gives_gapless_sequences(spark, corpus):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    pieces = corpus_pipeline.run(spark, corpus[0]).collect()
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    assert len(sequences) > 3


def test_empty_tables_pass_through(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, corpus[0]).count() == 0
