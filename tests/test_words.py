"""Test randomized word count jobs and jobs that read documents from text files."""

import math

import pytest
from pyspark.errors import AnalysisException

from tallyspark.plans import words
from tallyspark.sources.text_files import read_documents, write_documents
from tests.tables import assert_matches_sql, append_rows


def test_documents_are_split_only_on_lf_cr_and_crlf(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b'one\r\n\r"two" \rone\n')
    (tmp_path / "b.txt").write_bytes("x\x0by\x85z\N{LINE SEPARATOR}no ending".encode())
    texts = sorted(row.text for row in read_documents(spark, str(tmp_path)).collect())
    assert texts == [
        "",
        '"two" ',
        "one",
        "one",
        "x\x0by\x85z\N{LINE SEPARATOR}no ending",
    ]


def test_write_read_round_trip_preserves_documents(spark, tmp_path):
    texts = [
        "\N{BYTE ORDER MARK}first",
        "",
        " padded\t",
        "\N{BYTE ORDER MARK}later",
        "x",
        "x",
    ]
    documents = spark.createDataFrame(
        [(text,) for text in [None, *texts]], "text string"
    )
    write_documents(documents.coalesce(1), str(tmp_path / "files"))
    assert [
        row.text for row in read_documents(spark, str(tmp_path / "files")).collect()
    ] == texts


@pytest.mark.parametrize("partitions", [1, 5])
def test_corpus_report_preserves_case_punctuation_and_empty_tokens(
    spark, tmp_path, partitions
):
    path = tmp_path / "corpus.txt"
    path.write_text("a b a\nb  c\n\nA a,\n")
    assert (
        read_documents(spark, str(path), partitions).rdd.getNumPartitions()
        == partitions
    )
    assert words.corpus_report(spark, str(path), partitions).collect() == [(4, 6, 1.0)]


def test_corpus_report_handles_empty_file(spark, tmp_path):
    (tmp_path / "empty.txt").touch()
    assert words.corpus_report(spark, str(tmp_path)).collect() == [(0, 0, None)]


def test_corpus_report_rejects_invalid_arguments(spark, tmp_path):
    for partitions in (0, -1, 2.5):
        with pytest.raises(ValueError, match="positive integer"):
            words.corpus_report(spark, str(tmp_path), partitions)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        words.corpus_report(spark, str(tmp_path / "missing"))


def test_random_groups_partition_exact_counts_by_document(spark, data_dir):
    term_counts_by_word = {}
    for row in words.term_counts(spark, data_dir).collect():
        term_counts_by_word.setdefault(row.word, []).append(row.n)
    rows = words.word_count_random_groups(spark, data_dir).collect()
    assert sorted(row.word for row in rows) == sorted(term_counts_by_word)
    for word, n, group_counts in rows:
        n_nonempty_groups = sum(count > 0 for count in group_counts)
        assert len(group_counts) == 8
        assert n == sum(group_counts) == sum(term_counts_by_word[word])
        assert n_nonempty_groups <= len(term_counts_by_word[word])
        assert n_nonempty_groups == 8 or len(term_counts_by_word[word]) < 500


def test_top_k_sketch_estimates_are_within_error_bound(spark, data_dir):
    counts = sorted(
        words.word_count(spark, data_dir).collect(), key=lambda row: (-row.n, row.word)
    )
    tail_norm = math.sqrt(sum(row.n**2 for row in counts[20:]))
    rows = words.word_sketch_top_k(spark, data_dir).collect()
    assert sorted((row.word, row.n) for row in rows) == sorted(counts[:20])
    assert all(abs(row.est_n - row.n) <= tail_norm / 16 for row in rows)


def test_long_document_is_counted_without_truncation(spark, tmp_path):
    text = " ".join(f"w{number % 100_000}" for number in range(300_000))
    data_dir = append_rows(tmp_path, "corpus_lines", [(1, "long.txt", None, text)])
    assert words.term_counts(spark, data_dir).groupBy("n").count().collect() == [
        (3, 100_000)
    ]


def test_salting_preserves_word_totals(spark, awkward_dir, tiny_limits):
    result = words.word_count_by_file(spark, awkward_dir)
    assert_matches_sql(result, words.word_count_by_file, awkward_dir)
