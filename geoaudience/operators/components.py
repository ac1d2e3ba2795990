"""Connected components of a large graph with DataFrames.

Uses the alternating large-star / small-star iteration (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).  Each round is two
aggregations and two joins on the node key; the edge set never grows, and the
graph converges to one star per component centred on its smallest node in a
logarithmic number of rounds.  Each round's edges are checkpointed, so the
lineage stays short and a lost executor only recomputes one round.

A hub node with a huge number of neighbours is handled by the joins (adaptive
skew splitting) and map-side partial ``min`` aggregation; no window or
``collect_list`` gathers a node's neighbours into one task.  Nodes can be of
any orderable type, including structs, which lets a caller mix node kinds
(devices and IP addresses, households and postal codes) in one graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoaudience.session import ensure_checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge both ways, from one pass over ``edges``."""
    ways = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    return edges.select(F.explode(ways).alias("way")).select("way.u", "way.v")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest one: one edge, larger end first, for each of ``edges``."""
    both = _undirected(edges)
    mins = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return both.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(directed: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges lead from the larger end."""
    mins = directed.groupBy("u").agg(F.min("v").alias("m"))
    # The edge to the smallest neighbour itself becomes that of the node.
    end = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    return directed.join(mins, "u").select(end.alias("u"), F.col("m").alias("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number and hash sum of the distinct edges: equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst``; ``nodes`` (column ``node``)
    adds isolated nodes.  Returns ``(node, root)`` for every edge end and
    every extra node.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = (
        edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    before = _fingerprint(current)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = _undirected(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
    labels = labels.select(F.col("u").alias("node"), "root")
    if nodes is None:
        return labels
    all_nodes = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    return all_nodes.join(labels, "node", "full").select("node", F.coalesce("root", "node").alias("root"))


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes sharing a root."""
    sizes = labels.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "root").select("node", "root", "size")
