"""Count triangles with a single shuffle, in graphs of up to tens of millions of edges per part.

Vertices are hashed to P colors, and each color triple defines a cell. Every edge is replicated to
the P cells that can contain its triangles. Cells are counted independently, so nothing has to be
ranked, materialized or joined first. See Suri and Vassilvitskii, "Counting triangles and the curse
of the last reducer".

P is chosen so that a cell fits in one task. P, and thus the shuffle's replication factor, grows
with the square root of the edge count. Beyond ``MAX_COLORS``, the adjacency lists of
``triangles.build_graph`` are cheaper, and they scale to any size.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A cell of this size uses about 200 MB. A hub with a third of all edges can double that.
EDGES_PER_CELL = 2_000_000
MAX_COLORS = 8

MIN_ROWS_PER_TASK = 50_000
WEDGES_PER_STEP = 1_000_000


def colors_needed(n_rows: int) -> int:
    """Return the number of colors P that keeps the expected cell size within ``EDGES_PER_CELL``.

    A cell holds the edges of three color pairs, and each pair has 2 / P^2 of all edges.
    """
    return max(math.ceil(math.sqrt(6 * n_rows / EDGES_PER_CELL)), 2)


def can_count_in_cells(n_rows: int) -> bool:
    """Return whether parts with ``n_rows`` rows are small enough for ``count_in_cells``."""
    return colors_needed(n_rows) <= MAX_COLORS


def count_cell(u: np.ndarray, v: np.ndarray) -> int:
    """Count one cell's triangles by looking up each pair of a vertex's higher-ranked neighbors."""
    ids, indices = np.unique(np.concatenate([u, v]), return_inverse=True)
    ranks = np.argsort(np.argsort(np.bincount(indices)))[indices].reshape(2, -1)
    edges = np.unique(ranks.min(axis=0) * len(ids) + ranks.max(axis=0))
    low, high = np.divmod(edges, len(ids))
    wedge_counts = np.searchsorted(low, low, "right") - np.arange(len(edges)) - 1

    total = 0
    batch_ids = np.cumsum(wedge_counts) // WEDGES_PER_STEP
    for edge_indices in np.split(
        np.arange(len(edges)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        counts = wedge_counts[edge_indices]
        first = np.repeat(edge_indices, counts)
        second = (
            first
            + 1
            + np.arange(len(first))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        closing_edges = high[first] * len(ids) + high[second]
        nearest_edges = edges.take(np.searchsorted(edges, closing_edges), mode="clip")
        total += np.count_nonzero(nearest_edges == closing_edges)
    return total


def count_in_cells(df: DataFrame, n_parts: int, rows_per_part: int) -> DataFrame:
    """Return partial ``triangles`` counts that sum to the total per ``part`` of ``df``.

    ``df`` has columns (part, u, v). Parts are numbered from 0 and have at most ``rows_per_part``
    rows. Null endpoints and self-loops are dropped, and duplicate or reversed edges count once.
    """
    df = df.select("part", F.col("u").cast("long"), F.col("v").cast("long"))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows, n_colors = n_parts * rows_per_part, colors_needed(rows_per_part)
    target_parallelism = min(n_partitions, n_rows // MIN_ROWS_PER_TASK)
    while (
        n_parts * math.comb(n_colors + 2, 3) < target_parallelism
        and n_colors < MAX_COLORS
    ):
        n_colors += 1

    # Cell (a, a, b) also contains the triangles of (a, a, a), so other cells count them P - 1
    # times. The weight of (a, a, a) cancels the overcount. Two colors need no correction.
    colors = range(n_colors)
    all_triples = itertools.combinations_with_replacement(colors, 3)
    weights = {(a, b, c): 2 - n_colors if a == c else 1 for a, b, c in all_triples}
    triples = [triple for triple, weight in weights.items() if weight]
    cell_ids = {triple: cell_id for cell_id, triple in enumerate(triples)}
    cells_by_colors = [
        [
            cell_ids[triple]
            for c in colors
            if (triple := tuple(sorted((a, b, c)))) in cell_ids
        ]
        for a in colors
        for b in colors
    ]

    def count_triangles(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Deduplicate each batch as it arrives, since one repeated edge may dominate a cell.
        tables = (
            pa.table(batch).group_by(["u", "v"], use_threads=False) for batch in batches
        )
        edges = pa.concat_tables(table.aggregate([]) for table in tables)
        part, cell_id = divmod(key[0].as_py(), len(triples))
        count = weights[triples[cell_id]] * count_cell(
            edges["u"].to_numpy(), edges["v"].to_numpy()
        )
        yield pa.record_batch({"part": [part], "triangles": [count]})

    u, v = F.col("u"), F.col("v")
    cell_lookup = F.expr(str(cells_by_colors).replace("[", "array(").replace("]", ")"))
    edge_cells = cell_lookup[
        F.pmod(F.hash(u), n_colors) * n_colors + F.pmod(F.hash(v), n_colors)
    ]
    n_tasks = min(
        n_parts * len(triples), max(n_partitions, n_rows * n_colors // EDGES_PER_CELL)
    )
    return (
        df.filter(u != v)
        .withColumn("cell", F.explode(edge_cells))
        .withColumn("cell", F.col("part").cast("int") * len(triples) + F.col("cell"))
        .drop("part")
        .repartitionById(n_tasks, "cell")
        .groupBy("cell")
        .applyInArrow(count_triangles, "part long, triangles long")
    )
