"""Test that each stage's output feeds the next stage. All texts and addresses are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import generate_random_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path, tokenizer_dir
):
    clean = {n: " ".join(generate_random_words(200, seed=n)) for n in range(80)}
    unique_text = " ".join(generate_random_words(150, seed=100))
    passage = " ".join(clean[3].split()[20:80])
    message = " ".join(generate_random_words(150, seed=101))
    injected = {
        100: "too short",
        101: None,
        102: "### ".join(generate_random_words(100, seed=102)),
        103: clean[1],
        104: clean[2] + " with a new end",
        105: f"{passage} {unique_text}",
        106: f"{message} someone@mail.example",
    }
    rows = [*(clean | injected).items(), (5, clean[5]), (None, clean[6])]
    docs = spark.createDataFrame(
        [(*row, "en", None, len(row[1] or "")) for row in rows], SCHEMA
    )
    docs = docs.withColumns(
        dict.fromkeys(["kept", "rest", "n_words", "pii_spans"], F.lit("ours"))
    )
    docs.coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))

    segments = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    retained_ids_by_stage = [
        {None, 103, 104, 105, 106},
        {105, 106},
        {105, 106},
        {105, 106},
    ]
    for (name, _), ids in zip(corpus_pipeline.STAGES, retained_ids_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == docs.dtypes
        assert {row.doc_id for row in stage_df.collect()} == clean.keys() | ids
        assert all(
            (row.n_chars, row.kept) == (len(row.text), "ours")
            for row in stage_df.collect()
        )

    expected = clean | {105: unique_text, 106: f"{message} [EMAIL]"}
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    packed = b"".join(
        row.token_ids for row in segments.orderBy("sequence_id", "offset").collect()
    )
    assert np.frombuffer(packed, "<u4").tolist() == [
        token_id
        for text in expected.values()
        for token_id in [*tokenizer.encode(text).ids, 1]
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_long_null_and_duplicate_texts(
    spark, tokenizer_dir, name, stage
):
    long_text = " ".join(generate_random_words(150_000, seed=1))
    texts = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in texts], SCHEMA
    ).coalesce(2)
    rows = stage(spark, docs, "unused").collect()
    if name == "packing":
        assert Counter(row.doc_id for row in rows if row.start == 0) == Counter(
            n for n, _ in texts
        )
    else:
        expected = set(texts) if name == "near_dedup" else texts
        assert Counter(row[:2] for row in rows) == Counter(expected)


def test_quality_stage_keeps_long_text_without_truncation(spark):
    texts = [
        (n, " ".join(generate_random_words(150_000 if n == 0 else 200, seed=n)))
        for n in range(60)
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in texts], SCHEMA
    ).coalesce(2)
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs, "unused")
    assert sorted(row[:2] for row in filtered_df.collect()) == texts


def test_empty_corpus_produces_empty_output(spark, tmp_path, tokenizer_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
