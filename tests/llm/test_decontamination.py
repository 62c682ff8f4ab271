"""Test benchmark decontamination against a brute-force window-by-passage comparison."""

import random
import re
from fractions import Fraction

import pytest

from tallyspark.llm import decontamination
from tallyspark.llm.decontamination import (
    ADDED_COLUMNS,
    contamination_report,
    flag_contamination,
)
from tallyspark.workspace import ensure_checkpoint_dir
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_random_words
from tests.tables import assert_matches_sql


@pytest.fixture
def benchmark(spark):
    return lambda rows: spark.createDataFrame(
        list(rows), "item_id string, text string"
    ).coalesce(1)


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def extract_ngrams(words, size):
    """Return all n-grams of ``size`` words, treating a shorter input as a single n-gram."""
    return [words[n : n + size] for n in range(max(len(words) - size + 1, 1))]


def compute_expected_hits(text, items, window, containment, shingle_words):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        for passage in filter(None, extract_ngrams(split_words(item_text), window)):
            size = min(shingle_words, len(passage))
            shingles = set(extract_ngrams(passage, size))
            for start, ngram in enumerate(extract_ngrams(words, len(passage))):
                overlap = Fraction(
                    len(shingles & set(extract_ngrams(ngram, size))), len(shingles)
                )
                if (
                    ngram == passage
                    if containment == 1
                    else overlap >= Fraction(str(containment))
                ):
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def generate_edge_case_tables():
    """Generate documents and benchmark items, using a small vocabulary to force varied overlaps."""
    rng = random.Random(11)
    vocabulary = ["a", "B", "b", "c", "d", "e9", "\xc9", "\xe9", "Σ"]

    def make_text(n_words):
        return "".join(
            rng.choice(vocabulary) + rng.choice("   ,\n_") for _ in range(n_words)
        )

    items = [(str(n % 14), make_text(rng.randint(4, 14))) for n in range(16)]
    items += [
        ("one", "ONE!"),
        ("two", "two spaces"),
        (None, "d d d"),
        ("x", None),
        ("y", " .. "),
    ]
    items += [("same", "a a a a a a a"), ("same again", "A a a a a a a"), items[0]]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 30,
        *[make_text(rng.randint(0, 40)) for _ in range(40)],
    ]
    texts += [
        make_text(rng.randint(0, 3)) + (item or "")[n:]
        for n in (0, 3)
        for _, item in items
    ]
    rows = [(rng.choice([n, n, n, 7, None]), text) for n, text in enumerate(texts)]
    return rows + rows[-9:], items


@pytest.mark.parametrize(
    "window, containment, shingle_words, is_huge",
    [
        (5, 1, 3, False),
        (10, 1, 2, True),
        (8, 0.6, 2, False),
        (6, 0.75, 3, True),
        (1, 1, 3, False),
    ],
)
def test_has_no_false_negatives_or_false_positives(
    documents,
    benchmark,
    monkeypatch,
    request,
    window,
    containment,
    shingle_words,
    is_huge,
):
    if is_huge:
        request.getfixturevalue("tiny_limits")
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(decontamination, "FILTER_CELLS", 4)
    rows, items = generate_edge_case_tables()
    settings = (window, containment, shingle_words)
    flagged = flag_contamination(documents(rows), benchmark(items), *settings).collect()
    assert sorted(repr(row[:2]) for row in flagged) == sorted(map(repr, rows))
    for row in flagged:
        hits = [
            position
            for span in row.hit_spans
            for position in range(span.start, span.end)
        ]
        assert (row.n_words, hits, row.item_ids) == compute_expected_hits(
            row.text, items, *settings
        )
        assert (row.n_hit, row.contaminated) == (len(hits), bool(hits))
        assert all(a.end < b.start for a, b in zip(row.hit_spans, row.hit_spans[1:]))


def test_detects_passage_at_end_of_long_text(documents, benchmark):
    words = generate_random_words(200_000, 1)
    docs = documents([(1, " ".join(words)), (2, " ".join(words[:-3]))])
    flagged = flag_contamination(
        docs, benchmark([("q", " ".join(words[-12:]).upper())])
    )
    assert sorted(flagged.drop("text").collect()) == [
        (1, 200_000, 12, [(199_988, 200_000)], ["q"], True),
        (2, 199_997, 0, [], [], False),
    ]


def test_prefix_index_contains_only_rarest_shingles(spark, documents):
    ensure_checkpoint_dir(spark)
    passages = spark.createDataFrame([("a b c d e",)], "passage string")
    corpus = documents(
        [(1, "a b c d e"), (2, "a b x " * 5 + "b c x " * 3 + "d e x " * 2)]
    )
    for containment, expected in (
        (Fraction(1), [(2, 1)]),
        (Fraction(3, 4), [(2, 1), (3, 3)]),
    ):
        prefixes, _ = decontamination.build_prefix_index(
            passages, corpus, 2, containment
        )
        assert sorted(prefixes.select("offset", "n_rows").collect()) == expected


def test_empty_tables_and_invalid_containment(documents, benchmark):
    docs = documents([(1, "a b")])
    empty_docs = documents([])
    assert flag_contamination(docs, benchmark([])).collect() == [
        (1, "a b", 2, 0, [], [], False)
    ]
    assert flag_contamination(empty_docs, benchmark([("q", "a b")])).collect() == []
    with pytest.raises(ValueError, match="containment"):
        flag_contamination(docs, benchmark([]), containment=0)


def test_extra_columns_pass_through(documents, benchmark, assert_columns_pass_through):
    items = benchmark([("q", "b c")])
    docs = documents([(1, "a b c"), (2, "c b")]).selectExpr(
        "*", "1 AS item_id", "2 AS text_hash"
    )
    assert_columns_pass_through(
        lambda df: flag_contamination(df, items), docs, ADDED_COLUMNS
    )


def test_report_matches_sql_without_python_workers(spark, sample_dir, capsys):
    report = contamination_report(spark, sample_dir)
    assert_matches_sql(report, contamination_report, sample_dir)
    report.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
