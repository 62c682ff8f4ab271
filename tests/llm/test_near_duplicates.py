"""Test near-duplicate grouping of texts and embeddings against an all-pairs comparison."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import near_duplicates
from tallyspark.llm.near_duplicates import group_similar_embeddings, group_similar_texts
from tests import brute_force
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_random_words

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def compute_component_ids(ids, edges):
    """Return ``(component_id, kept)`` per row, using the minimum ID in its connected component."""
    min_ids = list(ids)
    for component in brute_force.find_connected_components(edges):
        for i in component:
            min_ids[i] = min(ids[j] for j in component if ids[j] is not None)
    return [
        (min_id, min_id is not None and min_id == row_id)
        for min_id, row_id in zip(min_ids, ids)
    ]


def compute_expected_text_groups(rows, size):
    shingles = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        ngrams = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        shingles.append(set(ngrams or [tuple(words)]) - {()})
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if 5 * min(len(shingles[a]), len(shingles[b]))
        >= 4 * max(len(shingles[a]), len(shingles[b]))
        > 0
        and 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    ids = [doc_id for doc_id, _ in rows]
    groups = compute_component_ids(ids, edges)
    return Counter(
        (doc_id, len(s), *group) for doc_id, s, group in zip(ids, shingles, groups)
    )


def compute_expected_embedding_groups(rows):
    normalized = {}
    for i, (_, embedding, label) in enumerate(rows):
        vector = np.array(embedding or [0], dtype=np.float32).astype(np.float64)
        if label is not None and np.isfinite(vector).all() and vector.any():
            normalized[i] = (label, len(vector)), vector / np.linalg.norm(vector)
    edges = [
        (a, b)
        for a, b in itertools.combinations(normalized, 2)
        if normalized[a][0] == normalized[b][0]
        and normalized[a][1] @ normalized[b][1] >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(itertools.chain(*edges))
    groups = compute_component_ids(ids, edges)
    return Counter((ids[i], degrees[i], *group) for i, group in enumerate(groups))


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_BLOCK", 8)
    monkeypatch.setattr("tallyspark.operators.skew.ROWS_PER_SALT", 8)


def test_tiles_cover_each_unresolved_pair_once(spark, small_tiles):
    members = spark.range(50).select(
        F.lit(0).alias("bucket"),
        F.col("id").alias("node"),
        (F.col("id") >= 20).alias("settled"),
        F.lit(20).alias("n_open"),
        F.lit(30).alias("n_settled"),
    )
    actual = []
    for tile in near_duplicates.tile_buckets(members).toArrow()["members"]:
        nodes = tile.values.field("node").to_numpy()
        assert len(nodes) < 30
        pairs = np.argwhere(near_duplicates.build_tile_pair_mask(tile.values))
        actual += [tuple(sorted(pair)) for pair in nodes[pairs].tolist()]
    assert sorted(actual) == [
        pair for pair in itertools.combinations(range(50), 2) if pair[0] < 20
    ]


def test_groups_texts_near_threshold_with_edge_cases(documents, small_tiles):
    rng = random.Random(1)
    base = generate_random_words(204, seed=1)
    texts = [*EDGE_CASE_TEXTS, "ONE", "one\n", "\xc9t\xe9", "\xe9t\xe9", "a b", "A  B"]
    for _ in range(70):
        edited = set(rng.sample(range(len(base)), rng.randint(1, 6)))
        texts.append(
            " ".join(
                str(rng.random()) if n in edited else w for n, w in enumerate(base)
            )
        )
    # Consecutive texts are exactly at the Jaccard threshold, except the last pair, just below it.
    chain = generate_random_words(129, seed=2)
    texts += [
        " ".join(chain[: n_shingles + 4]) for n_shingles in (125, 100, 80, 64, 51)
    ]
    words = generate_random_words(100_000, seed=3)
    texts += [
        " ".join(words),
        " ".join(words[5000:]),
        " ".join(words[:50_000] + words[::-1]),
    ]
    rows = [*enumerate(texts), *[(500 + n, texts[20]) for n in range(40)]]
    rows += [(None, "one"), (None, None), (4, "one"), (4, "other"), (-(2**63), "a b")]

    result = group_similar_texts(documents(rows)).collect()
    actual = Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in result
    )
    assert actual == compute_expected_text_groups(rows, 5)
    assert sorted(row["copy"] for row in result if row.doc_id == 4) == [0, 0, 1]


def test_prunes_templated_texts_before_shuffle(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_NODES", 0)
    template = generate_random_words(100, seed=0)
    verified_counts = []
    texts = [
        " ".join(template + generate_random_words(50, seed=n)) for n in range(1, 1500)
    ]
    rows = list(enumerate(texts + [text + " end" for text in texts[:30]]))
    original_verify = near_duplicates.verify_texts

    def verify_spy(candidates, *args):
        verified_counts.append(candidates.select("node").distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "verify_texts", verify_spy)
    result = (
        group_similar_texts(documents(rows)).select("doc_id", "component_id").collect()
    )
    assert dict(result) == {n: n % 1499 for n, _ in rows}
    assert 60 <= sum(verified_counts) < 100


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = near_duplicates.similar_text_groups(spark, sample_dir).collect()
    assert Counter(map(tuple, result)) == compute_expected_text_groups(rows, 2)


def test_sequential_test_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    minhash = near_duplicates.MinHash(1, threshold=0.8, miss_probability=0.01, seed=0)

    def compute_pass_rate(n_shared):
        signatures = []
        for pair_id in range(1000):
            words = [b"%d-%d" % (pair_id, n) for n in range(100)]
            for doc_words in (words[: 50 + n_shared // 2], words[50 - n_shared // 2 :]):
                signatures.append(list(minhash.sketch(b" ".join(doc_words))[1]))
        left = np.arange(0, 2000, 2)
        return len(minhash.plausible(np.array(signatures), left, left + 1)) / 1000

    assert compute_pass_rate(80) >= 0.99
    assert compute_pass_rate(60) <= 0.01


def test_groups_embeddings_near_threshold_with_edge_cases(spark, small_tiles):
    rng = np.random.default_rng(1)
    center = rng.standard_normal(16)
    cluster = (
        center + rng.standard_normal((60, 16)) * 0.036 * np.linalg.norm(center)
    ).tolist()
    arc = [[math.cos(0.19 * n), math.sin(0.19 * n)] for n in range(12)]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    extreme = [[3e38, 1e37], [1e-40, 0.0], [1.0, -0.0], [1.0, 0.0, 0.0]]
    vectors = [*cluster, *[cluster[0]] * 20, *arc, *invalid, *extreme]
    vectors += rng.standard_normal((100, 16)).tolist()
    rows = [(1000 - n, vector, 1) for n, vector in enumerate(vectors)]
    rows += [
        (1, cluster[0], 2),
        (2, cluster[0], None),
        (3, cluster[0], None),
        (None, arc[0], 1),
        rows[5],
    ]

    result = group_similar_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(2)
    )
    actual = result.drop("embedding", "label").collect()
    assert Counter(map(tuple, actual)) == compute_expected_embedding_groups(rows)


def test_finds_pairs_at_threshold_among_uncentered_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = np.eye(32)[0] + rng.standard_normal((4000, 32)) * 0.5 / math.sqrt(32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal((500, 32))
    orthogonal -= vectors[:500] * (vectors[:500] * orthogonal).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbors = 0.9801 * vectors[:500] + math.sqrt(1 - 0.9801**2) * orthogonal
    vectors = np.vstack([vectors, neighbors]).astype(np.float32).astype(np.float64)
    df = spark.createDataFrame(
        [(*row, 1) for row in enumerate(vectors.tolist())], VECTOR_SCHEMA
    )

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (normalized @ normalized.T >= 0.98).sum(axis=1) - 1
    result = (
        group_similar_embeddings(df.coalesce(4)).select("vec_id", "n_links").collect()
    )
    assert dict(result) == dict(enumerate(expected.tolist())) and expected.sum() >= 1000
    tuned_lsh = near_duplicates.tune_lsh_tables(
        df.withColumn("digest", df.vec_id), 0.98, 1e-4, 0
    )
    assert (
        tuned_lsh.n_projections
        > near_duplicates.PStableLSH(4500, 0.98, 1e-4, 0).n_projections
    )
    assert len(tuned_lsh.passes) > 1
    assert np.concatenate(tuned_lsh.passes).tolist() == list(range(tuned_lsh.n_tables))


def test_p_stable_lsh_has_high_recall_at_threshold_and_few_false_positives():
    lsh = near_duplicates.PStableLSH(
        2000, threshold=0.98, miss_probability=0.01, seed=0
    )
    vectors, orthogonal = np.random.default_rng(2).standard_normal((2, 2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal -= vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbors = 0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal
    assert (lsh.cells(vectors) == lsh.cells(neighbors)).any(axis=1).mean() >= 0.98
    assert (lsh.cells(vectors) == lsh.cells(orthogonal)).any(axis=1).mean() <= 0.01


def test_finds_shared_cells_across_batches_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "VECTORS_PER_CELL_RANGE", 30)
    monkeypatch.setattr(near_duplicates, "NODE_BITS", 3)
    # Duplicates of one vector fill the first partition, with one more in the last partition.
    vectors = np.random.default_rng(3).standard_normal((90, 8))
    vectors[:30], vectors[40:43], vectors[50] = vectors[89], vectors[70], vectors[80]
    lsh = near_duplicates.PStableLSH(90, threshold=0.98, miss_probability=0.01, seed=0)
    cells = lsh.cells(vectors) + np.arange(lsh.n_tables) * lsh.n_cells
    expected = [np.nonzero(cells == cell)[0].tolist() for cell in np.unique(cells)]

    rows = [(node, vector, 1) for node, vector in enumerate(vectors.tolist())]
    nodes = spark.createDataFrame(rows, "node long, embedding array<double>, label int")
    nodes = nodes.repartitionByRange(3, "node")
    first_pass, second_pass = np.array_split(np.arange(lsh.n_tables), 2)
    shared_cells = near_duplicates.find_shared_cells(nodes, lsh, first_pass)
    shared_cells = shared_cells.union(
        near_duplicates.find_shared_cells(nodes, lsh, second_pass)
    )
    actual = (
        shared_cells.groupBy("cell").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(group for _, group in actual) == sorted(
        g for g in expected if len(g) > 1
    )


@pytest.mark.parametrize("shuffle_per_pass", [100, 0.4])
def test_pair_colliding_in_every_lsh_table_is_counted_once(
    spark, monkeypatch, shuffle_per_pass
):
    monkeypatch.setattr(near_duplicates, "SHUFFLE_PER_PASS", shuffle_per_pass)
    vectors = np.random.default_rng(4).standard_normal((50, 32))
    rows = [
        (n, vector, 1)
        for n, vector in enumerate(np.vstack([vectors, 2 * vectors]).tolist())
    ]
    result = group_similar_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(2)
    )
    actual = result.select("vec_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, actual)) == [(n, 1, n % 50) for n in range(100)]


def test_empty_tables(spark, documents):
    assert group_similar_texts(documents([])).collect() == []
    assert (
        group_similar_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )


def test_extra_columns_pass_through(spark, documents, assert_columns_pass_through):
    docs = documents([(1, "a b"), (2, "A b")])
    assert_columns_pass_through(
        group_similar_texts, docs, ["component_id", "copy", "kept"]
    )
    vectors = spark.createDataFrame(
        [(1, [1.0], 0), (2, [2.0], 0)], VECTOR_SCHEMA
    ).coalesce(1)
    assert_columns_pass_through(group_similar_embeddings, vectors, ["n_links", "kept"])
