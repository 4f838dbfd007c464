"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import checkpoint_phase
from tillhouse.operators.joins import lookup_dimension


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to ``root``, its component's minimum ID.

    The number of iterations is logarithmic in the component size. Skew from high-degree nodes is
    handled by partial aggregation and a salted join.
    """
    edges_df = checkpoint_phase(_orient_edges(pairs_df, *pairs_df.columns))
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_phase(_small_star(edges_df))
        edges_df = checkpoint_phase(_large_star(edges_df))
    return edges_df


def _orient_edges(pairs_df: DataFrame, *id_cols: str) -> DataFrame:
    edges_df = pairs_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    return edges_df.filter("node > root").distinct()


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root")).toDF(join_key, "least")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_dimension(
        edges_df, _min_neighbours(edges_df, "node"), "node", row_id="root"
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _orient_edges(joined_df.withColumn("moved", source_node), "moved", "least")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_dimension(
        edges_df, _min_neighbours(edges_df, "root"), "root", row_id="node"
    )
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    nodes_df = edges_df.select("node").union(edges_df.select("root").distinct())
    return nodes_df.groupBy("node").count().filter("count > 1").isEmpty()
