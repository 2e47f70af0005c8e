"""Connected components by iterative graph contraction.

In each iteration every node merges into its lowest-priority neighbour, and the edges are rewritten
to connect the resulting groups. With pseudo-random priorities the graph shrinks by a constant factor
per iteration regardless of its shape, so a chain of n nodes takes about log n iterations, and fully
contracted components drop out
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``component``, ignoring self-loops.

    The component id is the id of one of its nodes, not necessarily the lowest.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_assign_components(edges, len(mappings)), "groups")
        mappings.append(mapping)
        edges = _deduplicate_edges(_contract_edges(edges, mapping))
    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")

    # Later mappings are smaller, so composing them in reverse joins the large first mapping only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = components.selectExpr("node AS component", "component AS merged")
        components = mapping.join(next_mapping, "component", "left")
        components = components.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _assign_components(edges: DataFrame, iteration: int) -> DataFrame:
    # Each priority is reused for two iterations, the number needed to fully contract a star graph. The
    # initial priority is the node id, because callers tend to link nodes to the lowest id in their group.
    seed = iteration // 2
    priority = f"xxhash64(candidate, {seed})" if seed else "candidate"
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(candidate, {priority}) AS component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.selectExpr("node AS a", "component AS group_a"), "a")
        .join(mapping.selectExpr("node AS b", "component AS group_b"), "b")
        .selectExpr("group_a AS a", "group_b AS b")
    )
