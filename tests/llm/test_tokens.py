"""Compare token counts and sequence packing with the tokenizer libraries run on unsplit texts."""

import itertools
import random
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from tallyspark.llm import tokens
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_random_words


def load_reference_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_splitting_and_batching_preserve_token_ids(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 97)
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 200)
    rng = random.Random(1)
    path = f"{tokenizer_dir}/{name}"
    alphabet = [*"aB   \n\n\t\r'st1.\xe9́Σ\xa0 \x85\x1c", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(500)
    ]
    texts += [
        f"a text with the {tokens.SEPARATOR} in it",
        "\u2581 a\u2581 \u2581b <s> </s>",
    ]
    encoder = tokens.Encoder(Path(path).read_bytes(), name.endswith(".model"))
    expected = list(map(load_reference_encoder(path), [text or "" for text in texts]))

    column = pa.array(["sliced off", *texts])[1:]
    ids, counts = encoder.encode(column)
    assert encoder.can_cut
    assert ids.tolist() == list(itertools.chain(*expected))
    assert counts.tolist() == encoder.count(column).tolist() == list(map(len, expected))


def test_splitting_is_disabled_for_context_dependent_tokenizer(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.normalizer = normalizers.Strip()
    encoder = tokens.Encoder(tokenizer.to_str().encode(), is_sentencepiece=False)
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False))
        for text in EDGE_CASE_TEXTS
    ]
    assert not encoder.can_cut
    assert encoder.count(pa.array(EDGE_CASE_TEXTS)).tolist() == expected


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["Los Angeles"]),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("Los", rstrip=True)]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("s A", "")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.FixedLength(5)
        ),
    ],
)
def test_counts_match_reference_when_tokens_cross_word_boundaries(
    tokenizer_dir, change
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    text = "To Los Angeles!"
    change(tokenizer)
    encoder = tokens.Encoder(tokenizer.to_str().encode(), is_sentencepiece=False)
    assert not encoder.can_cut
    assert encoder.count(pa.array([text])).tolist() == [len(tokenizer.encode(text))]


def test_long_text_is_split_into_evenly_sized_batches():
    texts = pa.array(["a", " ".join(generate_random_words(5000, seed=1)), "b"])
    batches = tokens.iter_word_batches(texts, tokens.WORD_BOUNDARIES, batch_bytes=1000)
    sizes = [len("".join(words.to_pylist())) for _, words in batches]
    assert all(990 <= size <= 1010 for size in sizes[:-1])


def test_token_counts_handle_edge_case_rows(spark, documents, tokenizer_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a " * 2048, "a " * 2049, "word " * 400_000]
    rows = [*enumerate(texts), (None, "x"), (4, "one")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    encode = load_reference_encoder(f"{tokenizer_dir}/word_bpe_49k.json")
    sizes = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    result = tokens.token_counts(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, result)) == Counter(
        (*row, row[2] > 2048) for row in sizes
    )


def test_split_cost_matches_brute_force_minimum():
    rng = random.Random(2)
    for _ in range(200):
        positions = [0, *itertools.accumulate(rng.choices(range(1, 11), k=8))]
        penalty = {position: rng.choice([0, 3, 12]) for position in positions}
        costs = {}
        for size in range(8):
            for interior_splits in itertools.combinations(positions[1:-1], size):
                windows = list(
                    itertools.pairwise(splits := (0, *interior_splits, positions[-1]))
                )
                if all(end - start <= 10 for start, end in windows):
                    costs[splits] = sum(
                        10 - (end - start) + penalty[end] for start, end in windows
                    )
        selected_splits = tokens.select_min_cost_splits(
            positions, list(penalty.values()), 10
        )
        assert costs[tuple(selected_splits)] == min(costs.values())


def test_rebatching_is_bounded_and_independent_of_input_batch_size(monkeypatch):
    monkeypatch.setattr(tokens, "RUN_BYTES", 200)
    docs = pa.record_batch({"text": ["x" * 68, None, "y" * 500, *[""] * 9]})
    for batch_size in (1, 5, 12):
        batches = tokens.rebatch_documents(
            docs[n : n + batch_size] for n in range(0, 12, batch_size)
        )
        assert [len(batch) for batch in batches] == [3, 7, 2]


def validate_and_get_sequence_lengths(pieces):
    """Assert that sorted pieces are contiguous in each sequence and return the sequence lengths."""
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("length", [7, 2048])
def test_packed_pieces_reconstruct_edge_case_documents_in_order(
    documents, tokenizer_dir, length
):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words(9000, seed=3)),
        "Short one. " * 2000,
    ]
    rows = [*enumerate(texts), (99, "twice"), (99, "twice"), (None, "last")]
    packed_df = tokens.pack_sequences(
        documents(reversed(rows)), path, end_id=1, length=length
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert max(validate_and_get_sequence_lengths(pieces)) <= length

    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(np.frombuffer(piece.token_ids, "<u4").tolist())
    encode = load_reference_encoder(path)
    expected = [(doc_id, [*encode(text or ""), 1]) for doc_id, text in rows]
    assert reconstructed == [(doc_id, len(ids), ids) for doc_id, ids in expected]


def test_documents_are_split_only_at_sentence_boundaries(documents, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = [(n, " This is a short sentence." * (7 * n + 1)) for n in range(30)]
    pieces = tokens.pack_sequences(
        documents(rows), path, end_id=1, length=256
    ).collect()
    last_ids = {int(np.frombuffer(piece.token_ids, "<u4")[-1]) for piece in pieces}
    assert last_ids == {1, *load_reference_encoder(path)(".")}


def test_sentence_within_sequence_length_is_not_split(documents, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = [(n, (" word" * (3 * n + 10) + ".") * 4) for n in range(38)]
    pieces = tokens.pack_sequences(
        documents(rows), path, end_id=1, length=128
    ).collect()
    assert all(piece.start % (3 * piece.doc_id + 11) == 0 for piece in pieces)


def test_packing_is_independent_of_order_and_partitioning(
    documents, tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(tokens, "DOCUMENTS_PER_RANGE", 40)
    rows = [
        (n % 250 or None, " ".join(generate_random_words(n % 30, n)) + ".")
        for n in range(300)
    ]
    pack = partial(
        tokens.pack_sequences, tokenizer_path=f"{tokenizer_dir}/byte_bpe_50k.json"
    )
    baseline, repartitioned = (
        pack(df, end_id=1, length=200).orderBy("sequence_id", "offset").collect()
        for df in (documents(rows), documents(reversed(rows)).repartition(7))
    )
    assert (
        baseline == repartitioned
        and len({piece.sequence_id >> 32 for piece in baseline}) > 3
    )
    doc_ids = [piece.doc_id for piece in baseline if piece.start == 0]
    assert doc_ids == [*sorted(doc_id for doc_id, _ in rows if doc_id), None, None]


def test_sample_documents_pack_with_little_padding(spark, sample_dir, tokenizer_dir):
    encode = load_reference_encoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ids_by_doc = {doc.doc_id: np.array([*encode(doc.text), 1], "<u4") for doc in docs}
    pieces = (
        tokens.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = validate_and_get_sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.98 * 2048 * len(lengths)
    )


def test_empty_tables_and_extra_columns(
    documents, tokenizer_dir, assert_columns_pass_through
):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    df = documents([(1, "a b")])
    assert tokens.count_tokens(documents([]), path).collect() == []
    assert tokens.pack_sequences(documents([]), path, end_id=1).collect() == []
    count = partial(tokens.count_tokens, tokenizer_path=path)
    assert_columns_pass_through(count, df, ["n_tokens"])
    wide_df = df.withColumns(
        dict.fromkeys(["text_hash", "id_range", "length"], df.text)
    )
    assert tokens.pack_sequences(wide_df, path, end_id=1).first()[:4] == (1, 3, 0, 3)


def test_encoder_loads_single_tokenizer_for_ordinary_text(tokenizer_dir):
    encoder = tokens.Encoder(
        Path(f"{tokenizer_dir}/byte_bpe_50k.json").read_bytes(), False
    )
    ids, _ = encoder.encode(pa.array(["One sentence. And another."]))
    assert encoder.ends_sentence[ids].sum() == 2
    assert sum(isinstance(value, Tokenizer) for value in vars(encoder).values()) == 1
