"""Connected components using alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). The number of steps is logarithmic in the path length, the edge count never
increases, and no node's adjacency list is ever collected in one place.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.operators.joins import join_lookup
from careratio.operators.sizing import Measured, checkpoint_and_measure
from careratio.sources.scratch import checkpoint


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (node, other) edges, map each node to `root`, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    edges = input_edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    for step in cycle((_large_star, _small_star)):
        edges = checkpoint(edges.distinct())
        unconverged = checkpoint_and_measure(_find_unconverged_nodes(edges))
        if unconverged.size_bytes == 0:
            break
        edges = step(edges, unconverged)
    return edges.toDF("node", "root")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's root nor its leaf, with their smallest neighbour."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return (
        endpoints.groupBy("node")
        .agg(F.min("low").alias("parent"), F.count("*").alias("degree"))
        .filter((F.col("parent") < F.col("node")) & (F.col("degree") > 1))
        .drop("degree")
    )


def _large_star(edges: DataFrame, parents: Measured) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = join_lookup(edges.withColumn("node", F.col("low")), parents, ["node"])
    return joined.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame, parents: Measured) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    joined = join_lookup(edges.withColumn("node", F.col("high")), parents, ["node"])
    return joined.select(
        F.when(F.col("parent") < F.col("low"), F.col("low"))
        .otherwise(F.col("high"))
        .alias("high"),
        F.coalesce("parent", "low").alias("low"),
    )
