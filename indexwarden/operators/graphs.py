"""Graph operators that traverse links between ids to any depth.

Both operators take a number of iterations logarithmic in the depth and never collect adjacency
lists. Each iteration is materialized to shared storage, so losing an executor recomputes at most
part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.operators.joins import lookup
from indexwarden.storage.scratch import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked `node` to the minimum id in its `component`, omitting that minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    high = F.greatest(src_col, dst_col)
    low = F.least(src_col, dst_col)
    edges = links.where(low < high).select(high.alias("high"), low.alias("low"))
    edges = materialize(edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def resolve_chains(links: DataFrame, node_col: str, successor_col: str) -> DataFrame:
    """Add each link's terminal node (`final_id`) and the number of hops to it (`n_steps`).

    Expects at most one link per node. If a chain runs into a cycle, both columns are null and
    `loops` is true. Uses pointer jumping: each iteration advances every unresolved chain to its
    target's current target. While any acyclic chain is unresolved, an iteration resolves at least
    one, so an iteration without progress means that only cycles remain.
    """
    chains = materialize(
        links.select(
            node_col,
            successor_col,
            F.col(successor_col).alias("target"),
            F.lit(1).cast("bigint").alias("n_steps"),
            F.lit(False).alias("ended"),
        ),
        "chains",
    )
    prev_n_unresolved = None
    n_unresolved = chains.count()
    while n_unresolved not in (0, prev_n_unresolved):
        chains = materialize(_jump_pointers(chains, node_col, successor_col), "chains")
        prev_n_unresolved = n_unresolved
        n_unresolved = chains.where(~F.col("ended")).count()
    return chains.select(
        node_col,
        successor_col,
        F.when(F.col("ended"), F.col("target")).alias("final_id"),
        F.when(F.col("ended"), F.col("n_steps")).alias("n_steps"),
        (~F.col("ended")).alias("loops"),
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_ids = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_ids, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    with_min_id = lookup(edges, _get_min_neighbours(edges), ["high"])
    return with_min_id.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    unconverged = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _jump_pointers(chains: DataFrame, node_col: str, successor_col: str) -> DataFrame:
    next_hops = chains.select(
        F.col(node_col).alias("target"),
        F.struct("target", "n_steps", "ended").alias("onward"),
    )
    advanced = (
        chains.where(~F.col("ended"))
        .join(next_hops, "target", "left")
        .select(
            node_col,
            successor_col,
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("n_steps") + F.coalesce("onward.n_steps", F.lit(0))).alias(
                "n_steps"
            ),
            F.coalesce("onward.ended", F.lit(True)).alias("ended"),
        )
    )
    return chains.where("ended").unionByName(advanced)
