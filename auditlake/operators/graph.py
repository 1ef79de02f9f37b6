"""Graph operators whose iteration count is logarithmic in the length of the longest path.

Each iteration runs a few joins and materializes the result to shared storage. This truncates the
lineage, so plans stay small and losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.joins import lookup_join
from auditlake.storage.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges `(a, b)` with its `component`, identified by a member node.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours, so
    the graph shrinks by a constant factor regardless of topology (randomised contraction; Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Use a self-loop to include
    a node that may be isolated.
    """
    mappings = []
    for seed in count():
        mapping = materialize(_merge_targets(edges, seed))
        mappings.append(mapping)
        edges = materialize(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            .filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break

    # Later mappings are smaller, so composing them in reverse order minimises the size of each join.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "into", labels)
    return labels.select("node", F.col("into").alias("component"))


def trace_roots(nodes: DataFrame) -> DataFrame:
    """Return `node, root, depth` by following `parent` links until the parent is not a known node.

    Nodes whose path enters a cycle are omitted. Each iteration doubles the distance traversed
    (pointer jumping), so if an iteration resolves no roots, all remaining paths lead into cycles.
    """
    known_nodes = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("_known")
    )
    is_root = F.col("_known").isNull()
    state = materialize(
        lookup_join(nodes, known_nodes, ["parent"], "left").select(
            "node",
            F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("root"),
            F.when(is_root, 0).otherwise(1).cast("long").alias("depth"),
            is_root.alias("done"),
        )
    )
    resolved_df = state.filter("done")
    while all(state.agg(F.bool_or("done"), F.bool_or(~F.col("done"))).first()):
        unresolved_df = state.filter(~F.col("done"))
        ancestors = resolved_df.unionByName(unresolved_df).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "done").alias("_ahead"),
        )
        state = materialize(
            lookup_join(unresolved_df, ancestors, ["root"]).select(
                "node",
                "_ahead.root",
                (F.col("depth") + F.col("_ahead.depth")).alias("depth"),
                "_ahead.done",
            )
        )
        resolved_df = resolved_df.unionByName(state.filter("done"))
    return resolved_df.drop("done")


def find_reachable(links: DataFrame) -> DataFrame:
    """Return the `node` values reachable from nodes flagged `start` by following `next`.

    Each iteration doubles the distance spanned by `next` (pointer jumping), and with it the
    explored part of each path. Traversal stops at cycles and at links to missing nodes.
    """
    state = materialize(links.select("node", "next", F.col("start").alias("reached")))
    while True:
        targets = state.filter("reached").select(F.col("next").alias("node")).distinct()
        successors = state.select(
            F.col("node").alias("next"), F.col("next").alias("_beyond")
        )
        is_target = F.col("_hit").isNotNull()
        state = materialize(
            lookup_join(state, successors, ["next"], "left")
            .join(targets.withColumn("_hit", F.lit(True)), "node", "left")
            .select(
                "node",
                F.col("_beyond").alias("next"),
                (F.col("reached") | is_target).alias("reached"),
                (~F.col("reached") & is_target).alias("new"),
            )
        )
        if state.filter("new").isEmpty():
            return state.filter("reached").select("node")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the node it merges `into` in one contraction step.

    On alternate iterations, a leaf always merges into its only neighbour. A hub then absorbs all
    its leaves at once, whereas hash order alone would merge only half of them per iteration.
    """

    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("name"),
        )

    directed_edges = F.expr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    neighbour = F.when(F.col("other") != F.col("node"), build_sort_key("other"))
    force_leaf_merge = F.lit(seed % 2 == 0) & (F.min(neighbour) == F.max(neighbour))
    target = F.least(
        F.min(neighbour),
        F.when(force_leaf_merge, None).otherwise(build_sort_key("node")),
    )
    return (
        edges.select(directed_edges).groupBy("node").agg(target["name"].alias("into"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its merge target, leaving unmapped nodes unchanged."""
    new_labels = mapping.select(
        F.col("node").alias(node_col), F.col("into").alias("_new")
    )
    joined_df = lookup_join(df, new_labels, [node_col], "left")
    return joined_df.withColumn(node_col, F.coalesce("_new", node_col)).drop("_new")
