"""Pure Python reference implementations of the graph algorithms, slow but easy to verify."""

from collections import defaultdict

from tests.tables import run_sql


def read_pairs(data_dir):
    table = run_sql(data_dir, "SELECT u, v FROM graph_edges")
    return list(zip(table["u"].to_pylist(), table["v"].to_pylist()))


def build_adjacency_sets(edges):
    neighbors = defaultdict(set)
    for u, v in edges:
        if u is not None and v is not None and u != v:
            neighbors[u].add(v)
            neighbors[v].add(u)
    return dict(neighbors)


def compute_edge_supports(edges):
    """Return the number of triangles containing each edge (u, v) with u < v."""
    neighbors = build_adjacency_sets(edges)
    return {
        (u, v): len(neighbors[u] & neighbors[v])
        for u in neighbors
        for v in neighbors[u]
        if u < v
    }


def triangles(edges):
    neighbors = build_adjacency_sets(edges)
    return {
        (u, v, w)
        for u, v in compute_edge_supports(edges)
        for w in neighbors[u] & neighbors[v]
        if v < w
    }


def find_connected_components(edges):
    neighbors = build_adjacency_sets(edges)
    unvisited = set(neighbors)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component.extend(neighbors[node] & unvisited)
            unvisited -= neighbors[node]
        yield set(component)


def compute_coloring_stddev_bound(edges, colors):
    """Return an upper bound on the standard deviation of one coloring estimate."""
    supports = compute_edge_supports(edges).values()
    return (
        colors**2 * sum(supports) / 3 + colors * sum(n * n for n in supports)
    ) ** 0.5
