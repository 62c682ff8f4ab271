"""Test text statistics against plain Python, and robust outlier detection on known outliers."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import quality
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_random_words

SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_statistics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def judge(docs):
    return quality.flag_outliers(quality.add_text_statistics(docs))


def test_statistics_match_plain_python(documents):
    rng = random.Random(1)
    words = generate_random_words(100_000, seed=1)
    fuzz_texts = [
        "".join(rng.choices("ab#   \n\n\r\xa0", k=rng.randrange(400)))
        for _ in range(200)
    ]
    boundary_cases = [
        words[:75] + words[:25],
        words[:74] + words[:25],
        words[:49],
        words[:50],
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts, *map(" ".join, boundary_cases)]
    texts += [" ".join(words + words[:900]), "a " * 50_000]
    for row in quality.add_text_statistics(documents(enumerate(texts))).collect():
        expected = compute_expected_statistics(row.text or "")
        assert {name: row[name] for name in expected} == expected


def test_inverse_and_determinant_match_numpy(spark):
    covariance = np.cov(
        np.random.default_rng(1).standard_normal((quality.N_FEATURES, 20))
    )
    result = (
        spark.range(1)
        .select(quality.invert(F.lit(covariance.ravel().tolist())))
        .first()[0]
    )
    assert result.precision == pytest.approx(np.linalg.inv(covariance).ravel())
    assert result.log_det == pytest.approx(np.linalg.slogdet(covariance).logabsdet)


def test_center_and_covariance_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(2)
    inliers = rng.standard_normal((4000, 6)) @ (np.eye(6) + 0.5)
    points = np.vstack(
        [inliers, rng.standard_normal((2000, 6)) + [30, -30, 0, 0, 0, 0]]
    )
    df = spark.createDataFrame(
        [(0, x) for x in points.tolist()], "cohort long, x array<double>"
    )
    df = df.withColumn("noise", F.lit([0.0] * 6))
    sizes = df.groupBy("cohort").agg(F.count("*").alias("n_rows"))
    model = quality.fit_cohort_mcd(
        df.checkpoint(), sizes, support=0.6, can_broadcast=True
    ).first()
    precision = np.linalg.inv(np.reshape(model.covariance, (6, 6)))
    variance_ratios = np.linalg.eigvals(precision @ np.cov(inliers.T)).real
    assert np.abs(model.center).max() < 0.2
    assert 0.6 < variance_ratios.min() and variance_ratios.max() < 1.1


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_detects_outliers_per_cohort(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(quality, "MAX_BROADCAST_COHORTS", max_broadcast)
    monkeypatch.setattr("tallyspark.operators.skew.ROWS_PER_SALT", 20)

    # The pipe-delimited and all-caps texts are synthetic test data.
    def make_text(seed, separator=" "):
        return separator.join(generate_random_words(80, seed))

    accepted = [(make_text(n), "en", "news") for n in range(150)]
    accepted += [(make_text(n, " | "), "en", None) for n in range(60)]
    accepted += [(make_text(1), "en", "rare"), (make_text(2), None, None)]
    rejected = [(make_text(3, " | "), "en", "news")] * 200
    rejected += [(make_text(4), "en", None), (None, "en", "news")]
    rejected += [(make_text(5, "!! ").upper(), lang, "rare") for lang in ("en", "xx")]
    rows = [(n or None, *row) for n, row in enumerate(accepted + rejected)]
    result = (
        judge(spark.createDataFrame(rows, SCHEMA).coalesce(2))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in result] == [True] * len(accepted) + [False] * len(
        rejected
    )


def compute_squared_mahalanobis(points, center, covariance):
    offsets = points - center
    return (offsets * np.linalg.solve(covariance, offsets.T).T).sum(axis=1)


def fit_numpy_mcd(points, noise, rng):
    """Run sort-based C-steps from 30 random starts and return the minimum-determinant fit."""
    support_size, fits = round(0.6 * len(points)), []
    draws = rng.standard_normal((200_000, 6))
    consistency_factor = 6 / np.sort((draws**2).sum(axis=1))[:120_000].mean()
    quartile_gaps = np.diff(np.percentile(points, [25, 50, 75], axis=0), axis=0)
    variances = (quartile_gaps.min(axis=0) / 0.6745) ** 2
    ridge = np.diag(noise.mean(axis=0) + 0.006 * variances + 1 / (12 * 1024**2))
    for _ in range(30):
        subset = points[rng.choice(len(points), 7, replace=False)]
        for _ in range(25):
            fit = (
                subset.mean(axis=0),
                consistency_factor * np.cov(subset.T, bias=True) + ridge,
            )
            subset = points[
                np.argsort(compute_squared_mahalanobis(points, *fit))[:support_size]
            ]
        fits.append(fit)
    return min(fits, key=lambda fit: np.linalg.det(fit[1]))


def test_outlier_flags_match_numpy_mcd_on_sample_data(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
        F.col("lang") == "en"
    )
    scored = judge(docs.withColumn("source", F.lit("all"))).filter(
        ~F.col("base_failed")
    )
    vectors = [
        quality.feature_vector().alias("x"),
        quality.zero_count_variance().alias("noise"),
    ]
    rows = (
        scored.select("text_hash", "n_words", "distance", "kept", *vectors)
        .distinct()
        .collect()
    )
    points = np.array([row.x for row in rows])
    noise = np.array([row.noise for row in rows])
    center, covariance = fit_numpy_mcd(points, noise, np.random.default_rng(3))
    distances = np.sqrt(compute_squared_mahalanobis(points, center, covariance))
    assert (
        np.percentile(np.abs(np.log([row.distance for row in rows] / distances)), 95)
        < 0.15
    )

    n_words = np.array([row.n_words for row in rows])
    cutoff = (
        10 * np.median(distances) * np.sqrt(np.maximum(np.median(n_words) / n_words, 1))
    )
    has_margin = np.abs(np.log(distances / cutoff)) > 0.2
    assert has_margin.mean() > 0.97 and (distances > cutoff).sum() > 10
    assert all(
        np.array([row.kept for row in rows])[has_margin]
        == (distances <= cutoff)[has_margin]
    )
    # For features that are rarely 0, the noise term contributes little to the fitted variance.
    is_dense = (points > 0).mean(axis=0) > 0.9
    assert is_dense.sum() == 3
    assert all(noise.mean(axis=0)[is_dense] < 0.05 * covariance.diagonal()[is_dense])


def test_outlier_flags_agree_with_held_out_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    report = quality.quality_report(spark, sample_dir).filter(~F.col("base_failed"))
    rates = (
        report.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    retention_by_label = dict(rates.collect())
    assert retention_by_label[1] >= 0.99 and retention_by_label[0] <= 0.1


def test_empty_table_and_extra_columns(spark, assert_columns_pass_through):
    assert judge(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame(
        [(1, " ".join(generate_random_words(60, seed=1)), "en", "a")], SCHEMA
    )
    assert judge(docs).select("distance", "kept").collect() == [
        (pytest.approx(0, abs=1e-9), True)
    ]
    added_columns = ["n_words", "base_failed", "distance", "own_weight", "kept"]
    assert_columns_pass_through(judge, docs, added_columns)
