"""Reject documents whose text statistics are outliers for their language and source.

Fixed thresholds only remove very short and highly repetitive texts. The rest are compared with
their cohort. Each document is converted to a feature vector, and each cohort gets a center and a
covariance from the minimum covariance determinant (MCD) estimator, which is robust to outliers.
Documents with a large Mahalanobis distance are rejected. All variances and the cutoff are estimated
from the corpus. Only built-in Spark functions are used.

    python -m tallyspark.llm.quality DOCUMENTS OUTPUT
"""

import argparse
import functools
import itertools
import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.skew import salted_join
from tallyspark.workspace import ensure_checkpoint_dir

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features other than the mean word length are ratios of two counts, listed here as
# (numerator, denominator, smallest possible nonzero numerator).
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 1),
    ("n_capitals", "word_chars", 1),
    ("n_non_letters", "word_chars", 1),
    ("n_dup_lines", "n_lines", 1),
    ("n_repeat_words", "n_words", 6),
)
N_FEATURES = 1 + len(RATIO_FEATURES)
# Features are quantized to multiples of 1 / GRID, so their sums are independent of row order and
# an exact median needs only a bounded histogram.
GRID = 1024
SHELLS_PER_LOG_UNIT = 16
MIN_LOG_DET_GAIN = 0.01
# Upper bound on the condition number of the covariance of robustly scaled features, as in the
# regularized MCD of Boudt, Rousseeuw, Vanduffel and Verdonck, 2020.
MAX_CONDITION = 1000
# At five texts per feature, a cohort's own fit has the same weight as its parent cohort's fit.
EVEN_WEIGHT_TEXTS = 5 * N_FEATURES
NORMAL_UPPER_QUARTILE = NormalDist().inv_cdf(0.75)
MAX_BROADCAST_COHORTS = 20_000


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add count statistics for each row's full ``text``, and the ``base_failed`` flag.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in
    words), ``n_non_letters``, ``n_capitals``, ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in
    a trigram that occurs more than once). ``base_failed`` flags texts that are too short or too
    repetitive, and ``text_hash`` identifies duplicate texts.

    A null or empty text has all counts 0 and fails. Other columns pass through, but existing
    columns with the same names as the added ones are overwritten.
    """
    words = F.col("words")
    keys = F.col("keys")
    trigrams = F.col("trigrams")

    # Sorting makes duplicate trigrams adjacent. Integers sort much faster than strings, so first
    # sort packed (hash, start) keys to find the few candidates, then sort and compare their text.
    def trigram_key(word: Column, start: Column) -> Column:
        trigram_hash = F.hash(word, F.get(words, start + 1), F.get(words, start + 2))
        return F.shiftleft(trigram_hash.cast("long"), 32) + start

    def find_duplicates(
        values: Column, is_equal: Callable[[Column, Column], Column]
    ) -> Column:
        """Return the elements of a sorted array that match a neighbor; some may appear twice."""
        indices = F.sequence(F.lit(0), F.size(values))
        dup_indices = F.filter(
            indices, lambda i: is_equal(F.get(values, i), F.get(values, i + 1))
        )
        return F.flatten(
            F.transform(dup_indices, lambda i: F.array(values[i], values[i + 1]))
        )

    def trigram_at(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        trigram = F.concat_ws(" ", *[F.get(words, start + n) for n in range(3)])
        return F.struct(trigram.alias("run"), start.alias("start"))

    candidates = find_duplicates(
        keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    repeated_starts = find_duplicates(trigrams, lambda a, b: a["run"] == b["run"])[
        "start"
    ]
    repeated_words = F.flatten(
        F.transform(repeated_starts, lambda i: F.array(i, i + 1, i + 2))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_non_letters": F.regexp_count("not_lower", F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count("not_lower", F.lit(r"\p{Lu}")),
        "n_symbols": F.regexp_count("not_lower", F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(repeated_words)),
        "text_hash": F.xxhash64("text"),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.drop(*counts, "base_failed")
        .select(
            F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text")
        )
        .withColumn("words", F.array_remove(F.split("text", r"\s+"), ""))
        .withColumn("not_lower", F.regexp_replace("text", r"[\p{Ll}\s]+", ""))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn("keys", F.sort_array(F.transform(words, trigram_key)))
        .withColumn(
            "trigrams",
            F.sort_array(F.transform(F.array_distinct(candidates), trigram_at)),
        )
        .select(
            "document",
            *[count.cast("long").alias(name) for name, count in counts.items()],
        )
        .select("document.*", *counts)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )


def feature_vector() -> Column:
    """Return the statistics as a vector of rates with variance-stabilizing transforms applied."""
    sqrt_rates = [
        F.sqrt(F.try_divide(count, total)) for count, total, _ in RATIO_FEATURES
    ]
    features = [F.log(F.try_divide("word_chars", "n_words")), *sqrt_rates]
    return F.array(*[F.rint(feature * GRID) / GRID for feature in features])


def zero_count_variance() -> Column:
    """Return the sampling variance to assume for each feature whose count is 0.

    Most clean texts have no symbols or duplicate lines. Such a feature has zero variance in any MCD
    subset, so a single occurrence would give an infinite distance. A count of 0 only shows that the
    rate is below one event per text, so a quarter of that rate is used as its Poisson noise.
    """
    variances = [
        F.when(F.col(count) == 0, F.try_divide(F.lit(min_count / 4), total)).otherwise(
            0
        )
        for count, total, min_count in RATIO_FEATURES
    ]
    return F.array(
        F.lit(0.0), *[F.rint(variance * GRID**2) / GRID**2 for variance in variances]
    )


def squared_mahalanobis_distance() -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center``, given ``precision``."""
    x = F.col("x")
    center = F.col("center")
    precision = F.col("precision")
    deviations = [x[i] - center[i] for i in range(N_FEATURES)]
    return sum(
        left
        * sum(
            precision[i * N_FEATURES + j] * right for j, right in enumerate(deviations)
        )
        for i, left in enumerate(deviations)
    )


def invert(covariance: Column) -> Column:
    """Return the inverse, as ``precision``, and the ``log_det`` of a positive definite matrix.

    Matrices are flat arrays in row-major order. Applying the sweep operator to each diagonal entry
    yields the negated inverse, and the product of the pivots is the determinant.
    """

    def sweep(state: Column, k: Column) -> Column:
        cells = state["cells"]
        pivot = cells[k * N_FEATURES + k]

        def update_cell(cell: Column, index: Column) -> Column:
            row = (index / N_FEATURES).cast("int")
            column = index % N_FEATURES
            correction = (
                cells[row * N_FEATURES + k] * cells[k * N_FEATURES + column] / pivot
            )
            return (
                F.when((row == k) & (column == k), -1 / pivot)
                .when((row == k) | (column == k), cell / pivot)
                .otherwise(cell - correction)
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(cells, update_cell).alias("cells"), log_det.alias("log_det")
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(N_FEATURES - 1)),
        F.struct(covariance.alias("cells"), F.lit(0.0).alias("log_det")),
        sweep,
        lambda state: F.struct(
            F.transform(state["cells"], lambda cell: -cell).alias("precision"),
            state["log_det"].alias("log_det"),
        ),
    )


def wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation for a chi-squared variable's cube root."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance)) * dof ** (1 / 3)


def fit_cohort_mcd(
    points: DataFrame, cohort_sizes: DataFrame, support: float, can_broadcast: bool
) -> DataFrame:
    """Return the MCD ``center`` and ``covariance`` of the feature vectors ``x`` per ``cohort``.

    Iterates the concentration step (C-step) of Rousseeuw and Van Driessen, 1999, for all cohorts at
    once: select the ``support`` fraction of points nearest to the current estimate, then refit.
    Each cohort is initialized from both the median and the mean, and the fit with the smaller
    determinant is selected. A fit converges when a step no longer reduces the determinant. This is
    guaranteed by a ridge term on the diagonal: the cohort's mean ``noise`` plus a small fraction of
    its quartile-based variance estimates.

    Points are never sorted. They are aggregated into narrow distance buckets (shells) with map-side
    partial aggregation, so a cohort with a third of all documents shuffles no more than any other.
    """
    dims = range(N_FEATURES)
    x = [F.col("x")[i] for i in dims]
    moments = {"n": F.lit(1.0)} | {f"sum_{i}": x[i] for i in dims}
    for i, j in itertools.combinations_with_replacement(dims, 2):
        moments[f"sum_{i}_{j}"] = x[i] * x[j]

    # Consistency factor: the central points of a normal sample underestimate its covariance.
    consistency = support / wilson_hilferty_distribution(N_FEATURES + 2).cdf(
        wilson_hilferty_distribution(N_FEATURES).inv_cdf(support)
    )
    cells = list(itertools.product(dims, dims))
    mean = [F.col(f"sum_{i}") / F.col("n") for i in dims]
    covariance = [
        consistency
        * (F.col(f"sum_{min(i, j)}_{max(i, j)}") / F.col("n") - mean[i] * mean[j])
        + (F.col("ridge")[i] if i == j else 0)
        for i, j in cells
    ]
    estimate = [
        F.array(*mean).alias("center"),
        F.array(*covariance).alias("covariance"),
    ]

    # The nearest shells get full weight until the support is met; the last gets a fractional weight.
    model_keys = ["cohort", "start", "log_det"]
    model_window = Window.partitionBy(model_keys)
    n_closer = F.sum("n").over(model_window.orderBy("shell")) - F.col("n")
    n_remaining = support * F.sum("n").over(model_window) - n_closer
    weight = F.greatest(F.lit(0.0), F.least(F.lit(1.0), n_remaining / F.col("n")))
    shell = F.floor(F.log1p(100 * squared_mahalanobis_distance()) * SHELLS_PER_LOG_UNIT)
    shell_sums = [F.sum(term).alias(name) for name, term in moments.items()]
    weighted_sums = [
        F.sum(F.col("weight") * F.col(name)).alias(name) for name in moments
    ]

    quartiles = [F.percentile(feature, [0.25, 0.5, 0.75]) for feature in x]
    # Use the nearer quartile: outliers on one side of the median do not distort the other side.
    variances = [
        F.pow(F.least(q[1] - q[0], q[2] - q[1]) / NORMAL_UPPER_QUARTILE, 2)
        for q in quartiles
    ]
    noise_floors = [F.avg(F.col("noise")[i]) + 1 / (12 * GRID**2) for i in dims]
    ridge = [
        noise + v * N_FEATURES / MAX_CONDITION
        for noise, v in zip(noise_floors, variances)
    ]
    precision = [
        1 / (variances[i] + ridge[i]) if i == j else F.lit(0.0) for i, j in cells
    ]
    initial_centers = F.array(
        F.array(*[q[1] for q in quartiles]), F.array(*map(F.avg, x))
    )
    cohorts = (
        points.groupBy("cohort")
        .agg(initial_centers, F.array(*precision), F.array(*ridge), F.count("*"))
        .toDF("cohort", "starts", "precision", "ridge", "n_texts")
        .checkpoint()
    )
    models = cohorts.select(
        "cohort",
        F.posexplode("starts").alias("start", "center"),
        "precision",
        F.lit(math.inf).alias("log_det"),
    )
    converged = []
    while not converged or not models.isEmpty():
        if can_broadcast:
            joined = points.join(F.broadcast(models), "cohort")
        else:
            joined = salted_join(points, models, ["cohort"], cohort_sizes, "inner")
        updated = (
            joined.groupBy(*model_keys, shell.alias("shell"))
            .agg(*shell_sums)
            .withColumn("weight", weight)
            .groupBy(model_keys)
            .agg(*weighted_sums)
            .join(cohorts.select("cohort", "ridge", "n_texts"), "cohort")
            .select(*model_keys, "n_texts", *estimate)
            .withColumn("inverse", invert(F.col("covariance")))
            .withColumn("gain", F.col("log_det") - F.col("inverse.log_det"))
            .select(
                "cohort",
                "start",
                "n_texts",
                "center",
                "covariance",
                "inverse.*",
                "gain",
            )
            .checkpoint()
        )
        converged.append(updated.filter(F.col("gain") < MIN_LOG_DET_GAIN))
        models = updated.filter(F.col("gain") >= MIN_LOG_DET_GAIN).drop(
            "n_texts", "covariance"
        )
    best_fit = F.min_by(
        F.struct("n_texts", "center", "covariance"), F.struct("log_det", "start")
    )
    fits = functools.reduce(DataFrame.union, converged)
    return fits.groupBy("cohort").agg(best_fit.alias("best")).select("cohort", "best.*")


def blend_fits(fits: Column) -> list[Column]:
    """Return ``center``, ``covariance`` and ``own_weight`` from the fits of three nested cohorts.

    Each fit is shrunk towards its parent cohort, with its own weight growing with sample size. The
    corpus has no parent, so its covariance is inflated instead and a tiny corpus rejects nothing.
    """
    own_weight, lang_weight, corpus_weight = (
        1 / (1 + F.pow(EVEN_WEIGHT_TEXTS / fits[level]["n_texts"], 4))
        for level in range(3)
    )

    def blend(name: str, inflation: Column | int) -> Column:
        def shrink(own_value: Column, i: Column) -> Column:
            prior = (
                lang_weight * fits[1][name][i]
                + (1 - lang_weight) * fits[2][name][i] * inflation
            )
            return own_weight * own_value + (1 - own_weight) * prior

        return F.transform(fits[0][name], shrink).alias(name)

    return [
        blend("center", 1),
        blend("covariance", 1 / corpus_weight),
        own_weight.alias("own_weight"),
    ]


def flag_outliers(
    statistics: DataFrame, support: float = 0.6, max_ratio: float = 10
) -> DataFrame:
    """Add a robust Mahalanobis ``distance`` and a ``kept`` flag to ``add_text_statistics`` output.

    Each document is compared with its ``lang`` and ``source`` cohort. A small cohort's fit is
    smoothly shrunk towards the language fit, and that towards the corpus fit; ``own_weight`` is the
    weight of the document's own cohort in the blend. All texts that pass the fixed thresholds are
    used for fitting, deduplicated within each language and source. The fit tolerates an outlier
    fraction of up to ``1 - support`` per cohort.

    Real text statistics have much heavier tails than a normal distribution, so the cutoff is not a
    normal quantile but ``max_ratio`` times the corpus median distance (floored at 1). Texts shorter
    than the median have noisier rates, so their cutoff is scaled by sqrt(median length / length).

    Rows with ``base_failed``, such as null and empty texts, have a null distance and are not kept.
    Long texts are not truncated. A null language or source is treated as a distinct value. Texts
    tied on distance are weighted equally in a fit, duplicate rows get the same result, and empty
    input returns no rows. Other columns pass through, but existing columns with the same names as
    the added ones are overwritten. Pass-through columns are written to the shared checkpoint
    directory, so drop the text first if only the flags are needed.
    """
    if not 0.5 <= support < 1 or max_ratio <= 1:
        raise ValueError("support must lie in [0.5, 1) and max_ratio above 1")
    ensure_checkpoint_dir(statistics.sparkSession)

    # Cohort ids, from most to least specific. JSON encoding distinguishes nulls from strings.
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    cohort_ids = [
        F.xxhash64(F.to_json(F.array(*keys))) for keys in ([lang, source], [lang])
    ]
    docs = statistics.drop("distance", "own_weight", "kept").select(
        F.struct("*").alias("document"),
        "text_hash",
        F.array(*cohort_ids, F.lit(0)).alias("cohorts"),
        F.when(~F.col("base_failed"), feature_vector()).alias("x"),
        zero_count_variance().alias("noise"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    docs = docs.checkpoint()

    samples = docs.filter(F.col("x").isNotNull())
    samples = samples.select("cohorts", "text_hash", "document.n_words", "x", "noise")
    samples = samples.distinct().checkpoint()
    exploded_cohorts = F.posexplode("cohorts").alias("width", "cohort")
    cohort_sizes = (
        docs.select(exploded_cohorts)
        .groupBy("cohort")
        .agg(F.count("*").alias("n_rows"))
    )
    cohort_sizes = cohort_sizes.checkpoint()
    can_broadcast = cohort_sizes.count() <= MAX_BROADCAST_COHORTS

    def join_on_cohort(df: DataFrame, lookup: DataFrame, salt_by: str) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(lookup), "cohort", "left")
        return salted_join(
            df, lookup, ["cohort"], cohort_sizes, "left", salt_by=[salt_by]
        )

    own_cohort = F.col("cohorts")[0]
    fits = fit_cohort_mcd(
        samples.select(exploded_cohorts, "x", "noise"),
        cohort_sizes,
        support,
        can_broadcast,
    )
    hierarchy = (
        samples.select("cohorts")
        .distinct()
        .select(own_cohort.alias("own"), exploded_cohorts)
    )
    sorted_fits = F.sort_array(
        F.collect_list(F.struct("width", "n_texts", "center", "covariance"))
    )
    models = (
        join_on_cohort(hierarchy, fits, "own")
        .groupBy(F.col("own").alias("cohort"))
        .agg(sorted_fits.alias("fits"))
        .select("cohort", *blend_fits(F.col("fits")))
        .withColumn("precision", invert(F.col("covariance"))["precision"])
        .drop("covariance")
        .checkpoint()
    )

    distance = F.sqrt(squared_mahalanobis_distance())
    fitted = join_on_cohort(
        samples.withColumn("cohort", own_cohort), models, "text_hash"
    )
    log_values = [
        F.rint(F.log1p(value) * GRID) / GRID for value in (distance, F.col("n_words"))
    ]
    log_medians = fitted.agg(*map(F.median, log_values)).first()
    median_distance, median_words = (math.expm1(median or 0) for median in log_medians)
    length_ratio = F.greatest(F.try_divide(F.lit(median_words), "n_words"), F.lit(1))
    cutoff = max_ratio * max(median_distance, 1) * F.sqrt(length_ratio)
    return (
        join_on_cohort(docs.withColumn("cohort", own_cohort), models, "row_id")
        .select("document.*", distance.alias("distance"), "own_weight")
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its distance from its cohort and its ``kept`` flag."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    statistics = add_text_statistics(
        docs.select("doc_id", "text", "lang", "source")
    ).drop("text")
    return flag_outliers(statistics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
        "own_weight",
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Sort documents into kept and rejected."
    )
    parser.add_argument("documents", help="Parquet table with text, lang and source")
    parser.add_argument("output", help="new folder for the result, partitioned by kept")
    parser.add_argument(
        "--max-ratio", type=float, default=10, help="smaller rejects more"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("quality outliers").getOrCreate()
    statistics = add_text_statistics(spark.read.parquet(args.documents))
    flagged = flag_outliers(statistics, max_ratio=args.max_ratio)
    flagged.write.partitionBy("kept").parquet(args.output)


if __name__ == "__main__":
    main()
