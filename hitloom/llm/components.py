"""Connected components by star contraction (based on Kiveris et al., "Connected Components in MapReduce", 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from hitloom.llm.frames import stored


def _find_parents(edges: DataFrame) -> DataFrame:
    """Find each node's parent (its smallest lower neighbor), flagging nodes with no other neighbor as leaves."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, low), struct(low AS node, bigint(NULL) AS low)))"
    )
    is_leaf = (count("low") == count("*")) & (F.min("low") == F.max("low"))
    return (
        endpoints.groupBy("node")
        .agg(F.min("low").alias("parent"), is_leaf.alias("leaf"))
        .filter("parent IS NOT NULL")
    )


def _compress_paths(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Relink each node and its lower neighbors to its grandparent, or to its parent if it has no grandparent."""
    with_parent_df = edges.join(parents.selectExpr("node AS high", "parent"), "high")
    with_grandparent_df = with_parent_df.join(
        parents.selectExpr("node AS parent", "parent AS grandparent"), "parent", "left"
    )
    return with_grandparent_df.selectExpr(
        "if(low = parent, high, low) AS high", "coalesce(grandparent, parent) AS low"
    ).distinct()


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each non-root ``node`` to ``root``, the lowest node in its component.

    The edge count never grows. Edges of high-degree nodes are pre-aggregated or split, never sent to a single task.
    """
    oriented_edges = input_edges.selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges = oriented_edges.filter("high != low")
    while True:
        parents = stored(_find_parents(edges), "parents")
        if parents.filter("NOT leaf").isEmpty():
            return parents.selectExpr("node", "parent AS root")
        edges = stored(_compress_paths(edges, parents), "edges")


def with_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``root`` row and its id, ``component_id``, to materialized members (``row``, ``id``, ``node``).

    Assumes ids are ordered by ``row`` and ``node`` is the lowest row among a member's exact duplicates.
    The added ``kept`` column is true only for roots.
    """
    with_root_df = members.join(find_component_roots(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    labeled_df = with_root_df.join(
        members.selectExpr("row AS root", "id AS component_id"), "root"
    )
    return labeled_df.withColumn("kept", col("row") == col("root"))


def with_canonical_row(rows: DataFrame) -> DataFrame:
    """Add ``node``, the lowest ``row`` with the same ``digest``, and ``copies``, the row count for that digest.

    Rows with a null digest are never treated as duplicates. The input is scanned more than once.
    """
    non_null_df = rows.filter("digest IS NOT NULL")
    digest_groups = non_null_df.groupBy("digest").agg(
        F.min("row").alias("node"), count("*").alias("copies")
    )
    joined_df = non_null_df.join(
        stored(digest_groups.filter("copies > 1"), "copies"), "digest", "left"
    )
    combined_df = joined_df.unionByName(
        rows.filter("digest IS NULL"), allowMissingColumns=True
    )
    return combined_df.withColumns(
        {"node": coalesce("node", "row"), "copies": coalesce("copies", lit(1))}
    )
