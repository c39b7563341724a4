"""Connected components of the graph with teams as nodes and matches as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from pitchledger.operators.skew import Lookup, with_group_totals
from pitchledger.sources.storage import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to the smallest in its ``component``.

    Each iteration contracts the graph by merging every node into its smallest neighbour, which
    collapses stars and cliques immediately. Every third iteration ranks the nodes by a reseeded
    hash instead. That shrinks any graph by a constant factor on average, so even a long chain takes
    a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    mappings = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges.select("a", "b"), edges=count("*")
        )
        if not metrics["edges"]:
            break
        mapping = Lookup.of(_merge_neighbours(edges, len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = map_nodes_to_components(edges, endpoint, mapping)
        edges = (
            edges.where(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
    if not mappings:
        return edges.toDF("node", "component")

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = Lookup.of(
            map_nodes_to_components(mapping.table, "component", components)
        )
    return components.table


def map_nodes_to_components(
    df: DataFrame, column: str, components: Lookup
) -> DataFrame:
    """Replace each node in ``column`` with its component. Unmatched nodes are left unchanged."""
    lookup = components.view(lambda table: table.toDF(column, "_component"))
    joined = lookup.join_onto(df, [column], "left")
    return joined.withColumn(column, coalesce("_component", column)).select(df.columns)


def _merge_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    bidirectional_edges = array(
        struct(col("a").alias("node"), col("b").alias("other")),
        struct(col("b").alias("node"), col("a").alias("other")),
    )
    edges_by_node = edges.select(inline(bidirectional_edges)).groupBy("node")
    if iteration % 3 < 2:
        return edges_by_node.agg(F.min(least("node", "other")).alias("component"))

    ranked_endpoints = (
        struct(
            xxhash64(lit(iteration), endpoint).alias("rank"),
            col(endpoint).alias("node"),
        )
        for endpoint in ("node", "other")
    )
    representatives = edges_by_node.agg(
        F.min(least(*ranked_endpoints))["node"].alias("chosen")
    )
    return with_group_totals(representatives, ["chosen"], component=F.min("node")).drop(
        "chosen"
    )
