"""Synthetic input tables and helpers for comparing job output with reference SQL."""

import functools
import inspect
import itertools
import math
import random
import uuid
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1
START_TIME = datetime(2025, 3, 4, 10, tzinfo=timezone.utc)

LONG = pa.int64()
TEXT = pa.string()
DATE = pa.date32()
TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    "documents": {"text": TEXT},
    "corpus_lines": {
        "doc_id": LONG,
        "file_name": TEXT,
        "load_date": DATE,
        "text": TEXT,
    },
    "edge_lines": {"line_id": LONG, "dataset": TEXT, "line": TEXT},
    "graph_edges": {"u": LONG, "v": LONG, "load_date": DATE},
    "lineitem": {"l_orderkey": LONG, "l_partkey": LONG},
    "stream_items": {"record_id": LONG, "port": LONG, "batch_time": TIME, "item": LONG},
    "stream_lines": {"record_id": LONG, "port": LONG, "batch_time": TIME, "line": TEXT},
    "item_lookups": {"lookup_id": LONG, "item": LONG},
    "item_ranges": {"range_id": LONG, "left_end": LONG, "right_end": LONG},
    "sketch_hashes": dict.fromkeys(
        ["sketch_row", "a", "b", "s3", "s2", "s1", "s0"], LONG
    ),
}

# Synthetic malformed lines for the tests.
MALFORMED_ITEMS = [
    *[
        "",
        " ",
        "+",
        "-",
        "ping",
        "1.0",
        "1e3",
        "0x10",
        "1 2",
        "1_0",
        "1,",
        '"1"',
        "--1",
        "1L",
    ],
    *[
        "\N{ARABIC-INDIC DIGIT ONE}",
        "1\N{NO-BREAK SPACE}",
        "1\N{LINE SEPARATOR}",
        "\x0b1",
        "1\x00",
    ],
    *[str(MAX_LONG + 1), str(MIN_LONG - 1), "9" * 500],
]
MALFORMED_EDGES = [
    *["", "u,v", "# 1,2", "1", "1,2,", "1,2,3", "1;2", "1\t2", ","],
    *[f"{field},2" for field in MALFORMED_ITEMS],
    *[f"2,{field}" for field in MALFORMED_ITEMS],
]


def day(day_of_month):
    return date(2025, 3, day_of_month)


def second(offset_seconds):
    return START_TIME + timedelta(seconds=offset_seconds)


def append_rows(data_dir, table_name, rows):
    """Append ``rows`` to a table in ``data_dir`` as one Parquet file and return ``data_dir``."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name]))
    # Write to a hidden file, which Spark ignores, so streaming jobs never read a partial file.
    name = uuid.uuid4().hex
    pq.write_table(arrow_table, table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / f"{name}.parquet")
    return str(data_dir)


@functools.cache
def awkward_rows():
    """Return synthetic edge-case rows for every table, including deliberately malformed ones."""
    rng = random.Random(7)
    texts = [
        *[
            "\N{BYTE ORDER MARK}a b",
            "a b a",
            "b  c",
            "",
            " ",
            None,
            "A a,",
            "a b a",
            " a\tb c ",
        ],
        *[
            "caf\xe9 cafe\u0301 \U0001f600 \uff5e",
            "a\xa0b a\u200bb",
            'say "a" \\n',
            "x" * 3000,
        ],
        *[" ".join(rng.choices("abcdefgh", range(8, 0, -1), k=12)) for _ in range(20)],
    ]
    corpus = [
        (f"file {n % 3}.txt", day(4 + n % 4), text) for n, text in enumerate(texts)
    ]
    corpus += [("nulls.txt", day(3), None), ("File 0.txt", day(9), "a")]

    ids = [MIN_LONG, MAX_LONG, -8191, 0, 8191, -1, 2**32, 10**18, *range(1, 25)]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(350)]
    pairs += [(0, leaf) for leaf in range(100, 160)] + [
        (n, n + 1) for n in range(200, 230)
    ]
    pairs += [(None, 1), (1, None), (None, None), (300, 300), *[(2, 1)] * 40]
    pairs += [
        *itertools.combinations(range(400, 407), 2),
        (406, 410),
        (410, 411),
        (411, 406),
    ]
    edges = [(u, v, day(rng.randint(3, 7))) for u, v in pairs] + [(None, 5, day(9))]

    edge_lines = [("clean.txt", f"{u},{v}") for u, v in pairs if None not in (u, v)]
    edge_lines += [("007", "\N{BYTE ORDER MARK}1,2"), ("007", None), ("", "1,1")]
    edge_lines += [("dirty + odd.txt", line) for line in MALFORMED_EDGES]
    edge_lines += [
        ("dirty + odd.txt", line)
        for line in ("007,+8", " 8 ,\t-0\t", "0" * 300 + ",7", "7,8", "8,7", "+7,07")
    ]

    values = [
        MIN_LONG,
        MAX_LONG,
        -5,
        0,
        1,
        10**9,
        10**9 + 1,
        2**31,
        None,
        *range(2, 150),
    ]
    weights = [3] * 9 + [60 / rank for rank in range(1, 149)]
    time_offsets = [-4000, 0, 1, 59, 60, 599, 600, 1799, 1800, 1801, 3599, 3600, 90000]
    items = [
        (rng.choice([1, 2]), second(rng.choice(time_offsets)), item)
        for item in rng.choices(values, weights, k=6000)
    ]
    items += [
        (3, second(7), None),
        (4, second(-5000), -9),
        (4, second(8), -8),
        (5, second(8), 6),
    ]
    items = [(record_id, *row) for record_id, row in enumerate(items)]
    items += items[:50]
    formats = ["{}", "{:+}", " {}\t", "{:030}"]
    lines = [
        (*row, None if x is None else rng.choice(formats).format(x))
        for *row, x in items
    ]
    lines += [(-1 - n, 1, second(0), line) for n, line in enumerate(MALFORMED_ITEMS)]

    bounds = [MIN_LONG, -5, 1, 2, 7, 500, 600, 10**9, MAX_LONG - 1, MAX_LONG, None]
    orders = [(rng.randint(1, 40), rng.choice([*ids, None])) for _ in range(150)] + [
        (99, 500)
    ] * 2
    return {
        "documents": [
            (text,) for text in [*texts, "a\nb\r\nc\rd \n e\n", "a\r", "\n\r"]
        ],
        "corpus_lines": [(doc_id, *row) for doc_id, row in enumerate(corpus)],
        "edge_lines": [(line_id, *row) for line_id, row in enumerate(edge_lines)],
        "graph_edges": edges,
        "lineitem": orders,
        "stream_items": items,
        "stream_lines": lines,
        "item_lookups": list(enumerate([*values, 2, 2, 777_777])),
        "item_ranges": [
            (n, *pair) for n, pair in enumerate(itertools.product(bounds, [*bounds, 7]))
        ],
        "sketch_hashes": [
            (row, *[rng.randrange(2**31 - 1) for _ in range(6)])
            for row in (40, -3, 2**40, 7)
        ],
    }


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table):
    """Return the rows of an Arrow table as tuples, sorted by the non-float columns, nulls last."""
    key_indices = [
        n
        for n, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(row[n] is None, row[n]) for n in key_indices])


def assert_matches_sql(result_df, job, data_dir):
    """Assert that a result's schema and rows match the job's reference query, ``sql/<job>.sql``."""
    sql = (
        Path(inspect.getfile(job))
        .with_name("sql")
        .joinpath(f"{job.__name__}.sql")
        .read_text()
    )
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        for a, b in zip(actual_row, expected_row):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (actual_row, expected_row)
