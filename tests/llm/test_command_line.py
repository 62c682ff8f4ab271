"""Test each module as a script, where its functions are pickled by value for the executors."""

import runpy
import sys

import pytest

pytestmark = pytest.mark.filterwarnings("ignore:.*found in sys.modules:RuntimeWarning")

SCHEMA = """
    doc_id long, text string, lang string, source string, page_id long, url string, html string,
    vec_id long, embedding array<float>, label int,
    item_id long, conv_id long, turn long, role string
"""
# The email address is synthetic test data.
TEXT = "write to a@b.example today"


@pytest.fixture
def run_script(spark, tmp_path, tokenizer_dir, monkeypatch):
    rows = [(n, TEXT, "en", "news", n, None, TEXT, n, [1.0, 2.0], 0) for n in (1, 2)]
    rows = [
        (*row, row[0], 7, row[0], role) for row, role in zip(rows, ("user", "tool"))
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in"))

    def run(command):
        module, *arguments = command.format(tmp=tmp_path, models=tokenizer_dir).split()
        monkeypatch.setattr(sys, "argv", [module, *arguments])
        runpy.run_module(f"tallyspark.llm.{module}", run_name="__main__")

    return run


@pytest.mark.parametrize(
    "commands, column, expected",
    [
        (["substrings {tmp}/in {tmp}/out --window 3"], "text", ["", TEXT]),
        (
            ["tokens count {tmp}/in {models}/byte_bpe_50k.json {tmp}/out"],
            "n_tokens",
            [8, 8],
        ),
        (
            ["tokens pack {tmp}/in {models}/byte_bpe_50k.json {tmp}/out"],
            "offset",
            [0, 9],
        ),
        (["near_duplicates embeddings {tmp}/in {tmp}/out"], "kept", [False, True]),
        (["pii redact {tmp}/in {tmp}/out"], "text", ["write to [EMAIL] today"] * 2),
        (["quality {tmp}/in {tmp}/out"], "n_words", [4, 4]),
        (["sharding {tmp}/in {tmp}/out --group doc_id"], "shard", [0, 1]),
        (["decontamination {tmp}/in {tmp}/in {tmp}/out"], "n_hit", [6, 6]),
        (
            ["conversation_repair {tmp}/in {tmp}/out --truncated-cost 0"],
            "report/audit",
            ["KR"],
        ),
        (["prefix_trie {tmp}/in {tmp}/out"], "nodes/depth", [0, 1, 2]),
        (
            ["warc write {tmp}/in {tmp}/warc", "warc read {tmp}/warc {tmp}/out"],
            "html",
            [TEXT] * 2,
        ),
        (
            [
                "bpe encode {tmp}/in {models}/byte_bpe_50k.tiktoken {tmp}/ids",
                "bpe decode {tmp}/ids {models}/byte_bpe_50k.tiktoken {tmp}/out",
            ],
            "text",
            [TEXT] * 2,
        ),
    ],
)
def test_script_writes_expected_output(
    spark, tmp_path, run_script, commands, column, expected
):
    for command in commands:
        run_script(command)
    table, _, column = column.rpartition("/")
    result = spark.read.parquet(str(tmp_path / "out" / table))
    assert sorted(row[column] for row in result.collect()) == expected
