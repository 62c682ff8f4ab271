"""Hash functions that assign colors to vertices and groups to edges.

Every "random" assignment is a seeded hash of the vertex or edge. Unlike ``rand()``, it does not
depend on partitioning or row order, so it is deterministic across task retries and batches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the affine color hash.
COLOR_PRIME = 8191

# Default (a, b) coefficients of the affine hash, one pair per repetition.
COLOR_HASHES = ((1237, 4099), (5021, 77), (311, 6007), (7333, 2048), (2718, 3141))


def affine_hash_color(
    vertex: Column, n_colors: int, coefficients: tuple[int, int]
) -> Column:
    """Return ``((a * vertex + b) mod 8191) mod n_colors``, without overflow for any 64-bit id.

    Any system can reproduce this coloring from its two coefficients. Ids that are equal mod 8191
    always share a color, though, so prefer ``random_color`` for unbiased estimates.
    """
    if n_colors < 1:
        raise ValueError(f"colors must be at least 1, got {n_colors}")
    a, b = (coefficient % COLOR_PRIME for coefficient in coefficients)
    return ((F.pmod(vertex, COLOR_PRIME) * a + b) % COLOR_PRIME % n_colors).cast("int")


def random_color(
    vertex: Column, n_colors: int, seed: int, run: Column | int = 1
) -> Column:
    """Return a color from 0 to ``n_colors - 1``, independent across vertices and runs."""
    if n_colors < 1:
        raise ValueError(f"colors must be at least 1, got {n_colors}")
    vertex_hash = F.xxhash64(F.lit(seed), F.lit(run).cast("long"), vertex.cast("long"))
    return F.pmod(vertex_hash, n_colors).cast("int")


def random_edge_group(u: Column, v: Column, groups: int, seed: int) -> Column:
    """Return a group from 0 to ``groups - 1``, the same for all copies of an undirected edge."""
    if groups < 1:
        raise ValueError(f"groups must be at least 1, got {groups}")
    edge_hash = F.xxhash64(
        F.lit(seed), F.least(u, v).cast("long"), F.greatest(u, v).cast("long")
    )
    return F.pmod(edge_hash, groups).cast("int")
