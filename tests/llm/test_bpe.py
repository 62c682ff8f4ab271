"""Test that BPE in Spark expressions matches tiktoken and round-trips losslessly."""

import hashlib
import random
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyspark.llm import bpe
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_random_words


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def splitter(ranks):
    return bpe.Splitter.for_ranks(ranks)


def test_splitting_matches_tiktoken_for_every_code_point(splitter):
    # With these merges, the ids show whether a character was grouped with its neighbors.
    merges = [
        b"'s",
        *[prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(256)],
    ]
    ranks = {
        token: n
        for n, token in enumerate([bytes([byte]) for byte in range(256)] + merges)
    }
    settings = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    encoding = tiktoken.Encoding("probe", **settings)
    for start in range(0, 0x110000, 0x8000):
        chars = [
            chr(code)
            for code in range(start, start + 0x8000)
            if not 0xD800 <= code < 0xE000
        ]
        text = "".join(f"a{char}'s 1{char} " for char in chars)
        pattern = splitter.basic if start < 0x10000 else splitter.full
        ids = [
            n
            for match in pattern.findall(text)
            for n in encoding._encode_single_piece(match)
        ]
        assert ids == encoding.encode_ordinary(text)


def test_edge_cases_and_long_words_match_tiktoken_and_round_trip(
    documents, ranks, library
):
    rng = random.Random(1)
    fuzzed = [
        "".join(rng.choices("ab \n'st1.\xe9你\U0001f600\xa0", k=60)) for _ in range(100)
    ]
    long_words = [
        "a" * 100_001,
        "".join(generate_random_words(20_000, seed=1)),
        "你好" * 500,
    ]
    long_words += [
        "\u088f's \U000323b0's",
        "=" * 300 + "-" * 4000,
        "x" + "\U0001f600" * 200,
    ]
    long_text = " ".join(generate_random_words(25_000, seed=2))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *fuzzed, *long_words, long_text]),
        *[(None, "one")] * 2,
    ]
    result = (
        bpe.encode_texts(documents(rows), ranks)
        .withColumn("decoded", bpe.decode_tokens(F.col("token_ids"), ranks))
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_words_are_split_into_padded_byte_arrays(splitter):
    # U+31350 has been a letter since Unicode 15, and U+001C is not whitespace.
    expected = [[" it", "'s"], ["\n", "a\U00031350b", "12"], [], [" \x1c!"]]
    actual = splitter.split(pa.array(map("".join, expected))).to_pylist()
    assert [
        [bytes(match[1:-2]).decode() for match in word] for word in actual
    ] == expected
    assert splitter.split(pa.array([], pa.string())).to_pylist() == []


def test_every_multibyte_token_has_one_merge(ranks):
    multibyte_ranks = [rank for token, rank in ranks.items() if len(token) > 1]
    assert sorted(bpe.build_merge_table(ranks).values()) == sorted(multibyte_ranks)


def test_digests_with_common_and_rare_words(
    spark, sample_dir, tmp_path, library, monkeypatch
):
    monkeypatch.setattr(bpe, "MAX_COMMON_WORDS", 5_000)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for row in docs.collect():
        ids = library.encode_ordinary(row.text)
        hash_inputs = (",".join(map(str, ids)), row.text)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(bpe.round_trip_digests(spark, str(tmp_path)).collect()) == sorted(
        expected
    )


def test_dictionary_is_bounded_and_keeps_most_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_COMMON_WORDS", 500)
    frequent_words = [f" a{n}" for n in range(100)]
    rare_words = [f" b{n}" for n in range(2_000)]
    text = F.concat(
        F.format_string("once%d", "id"),
        F.lit("".join(frequent_words)),
        F.when(F.col("id") < 2, "".join(rare_words)).otherwise(""),
    )
    docs = spark.range(4, numPartitions=4).select(text.alias("text"))
    selected_words = {row.word for row in bpe.find_common_words(docs).collect()}
    assert set(frequent_words) < selected_words < {*frequent_words, *rare_words}
    assert 400 <= len(selected_words) <= 500


def test_dictionary_lookup_across_batches_and_runs(monkeypatch, splitter):
    monkeypatch.setattr("tallyspark.llm.tokens.RUN_BYTES", 60)
    texts = ["ab ab, ab", "c", None, "", "d ab", " ab e f e ab", ""]
    docs = pa.record_batch({"document": range(len(texts)), "text": texts})
    dictionary = pa.table({"word": [" ab", "unused"], "ids": [list(b" ab"), [0]]})
    for batch_size in (1, 3, 100):
        batches = pa.table(docs).to_batches(batch_size)
        output_batches = list(bpe.encode_known_words(batches, dictionary, splitter))
        assert len(output_batches) > 1
        reassembled = []
        for row in pa.Table.from_batches(output_batches).to_pylist():
            words = [
                b"".join(bytes(match[1:-2]) for match in word) for word in row["words"]
            ]
            assert b" ab" not in words and len(set(words)) == len(words)
            unknown_ids = [list(words[index]) for index in row["numbers"]] + [[]]
            segments = zip(row["known_ids"], unknown_ids, strict=True)
            reassembled.append(
                sum((known + unknown for known, unknown in segments), [])
            )
        assert reassembled == [list((text or "").encode()) for text in texts]


def test_small_vocabulary_empty_table_and_extra_columns(
    spark, documents, assert_columns_pass_through
):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"aab": 257}
    encode = partial(bpe.encode_texts, ranks=ranks)
    docs = documents([(1, "aaab aab")])
    assert encode(docs).first().token_ids == [256, ord("a"), ord("b"), ord(" "), 257]
    assert encode(documents([])).collect() == []
    assert_columns_pass_through(encode, docs, ["token_ids"])

    ids = spark.createDataFrame(
        [([257, 999, None, -1],), ([],), (None,)], "ids array<int>"
    )
    decoded = ids.select(bpe.decode_tokens(F.col("ids"), ranks).cast("string"))
    assert decoded.collect() == [
        ("aab" + 3 * "\N{REPLACEMENT CHARACTER}",),
        ("",),
        (None,),
    ]
