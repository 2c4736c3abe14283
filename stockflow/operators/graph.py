"""Graph algorithms over (`node`, `hub`) memberships, where nodes that share a hub are connected.

The bipartite representation keeps the data size linear, because node pairs within a hub are never
enumerated. Each step is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor failure to one step.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockflow.operators.joins import join_skewed
from stockflow.storage import materialize, materialize_bucketed


def _shared_hub_memberships(memberships: DataFrame) -> DataFrame:
    """Return the distinct memberships of hubs with multiple nodes, with the hub's minimum node as `head`."""
    hub_bounds = memberships.groupBy("hub").agg(
        expr("min(node) AS head"), expr("max(node) AS tail")
    )
    return join_skewed(
        memberships.distinct(), hub_bounds.filter("head != tail").drop("tail"), ["hub"]
    )


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by a representative node.

    Each iteration contracts every node into its minimum-hash neighbour and relabels the edges
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Reseeding the
    hash each time shrinks the graph by a constant factor per iteration, even for long chains.
    """
    edges = materialize(
        _shared_hub_memberships(memberships)
        .filter("node != head")
        .selectExpr("node AS a", "head AS b"),
        "edges",
    )
    mappings = []
    while not edges.isEmpty():
        neighbours = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        candidates_sql = ", ".join(
            f"struct(xxhash64({len(mappings)}, {endpoint}) AS draw, {endpoint} AS node)"
            for endpoint in "ab"
        )
        mapping = neighbours.groupBy("node").agg(
            expr(f"min(least({candidates_sql})).node AS component")
        )
        mappings.append(materialize(mapping, "merges"))
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = join_skewed(
                edges, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.selectExpr(other_endpoint, f"component AS {endpoint}")
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(edges.distinct(), "edges")

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        final_components = later.selectExpr("node AS component", "component AS final")
        joined = join_skewed(earlier, final_components, ["component"], "left")
        return joined.selectExpr("node", "coalesce(final, component) AS component")

    return (
        reduce(compose_mappings, reversed(mappings))
        if mappings
        else edges.toDF("node", "component")
    )


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its minimum `hops` from a source and the smallest `source` at that distance.

    Runs a multi-source breadth-first search. The graph is undirected, so a step can only revisit the
    previous level and its hubs, and earlier levels are never reread. Memberships are bucketed by node
    and by hub, so each step shuffles only its frontier, and each hub is expanded once.
    """
    by_node = materialize_bucketed(
        _shared_hub_memberships(memberships).drop("head"), "links", "node"
    )
    by_hub = materialize_bucketed(by_node, "links", "hub")
    levels = [
        materialize(
            sources.distinct().selectExpr("node", "0 AS hops", "node AS source"),
            "level",
        )
    ]
    min_source = expr("min(source) AS source")
    frontier_hubs = by_hub.filter("false")
    for hops in count(1):
        if levels[-1].isEmpty():
            break
        hubs = by_node.join(levels[-1], "node").groupBy("hub").agg(min_source)
        hubs = hubs.join(
            frontier_hubs.selectExpr("hub", "true AS is_used"), "hub", "left"
        ).filter("is_used IS NULL")
        frontier_hubs = materialize(hubs.drop("is_used"), "hubs")
        reached = by_hub.join(frontier_hubs, "hub").selectExpr(
            "node", f"{hops} AS hops", "source"
        )
        nearest = (
            reached.union(levels[-1])
            .groupBy("node")
            .agg(expr("min(hops) AS hops"), min_source)
        )
        levels.append(materialize(nearest.filter(f"hops = {hops}"), "level"))
    return reduce(DataFrame.union, levels)
