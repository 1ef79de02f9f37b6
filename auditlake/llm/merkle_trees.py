"""Build any number of binary Merkle trees of any size, persisting only every `stride`th level.

Until a single root remains, each pair of sibling hex digests is concatenated and hashed with
SHA-256; an unpaired last node is hashed alone. Between two persisted levels, a tree is split into
aligned subtrees of `2 ** stride` nodes. Each subtree fits in one row, and its internal nodes are
recomputed on demand, so per-task memory does not grow with tree size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.columns import indices
from auditlake.operators.joins import lookup_join
from auditlake.operators.ordered import with_position

# A proof has one step per level, from leaf to root. A side with no sibling is an empty string.
_PROOF_TYPE = "array<struct<left:string, right:string>>"

# `width` is the number of nodes in the tree at this node's level.
_NODE_SCHEMA = "tree string, position bigint, width bigint, digest string"
_SUBTREE_KEY = ["tree", "parent"]


@dataclass(frozen=True)
class Forest:
    """Merkle trees with levels 0, `stride`, ..., `top` persisted under `{path}/level={n}`.

    The roots of shorter trees are propagated to the top level unchanged.
    """

    spark: SparkSession
    path: str
    stride: int
    top: int

    @classmethod
    def grow(
        cls, leaves: DataFrame, order_by: list[str], path: str, stride: int
    ) -> "Forest":
        """Build one Merkle tree per `tree` key from its `digest` values, sorted by `order_by`.

        `leaves` must already be materialised.
        """
        widths = leaves.groupBy("tree").agg(F.count("*").alias("width"))
        height = ((widths.agg(F.max("width")).first()[0] or 1) - 1).bit_length()
        forest = cls(leaves.sparkSession, path, stride, -(-height // stride) * stride)

        indexed_leaves = with_position(leaves, ["tree"], order_by)
        indexed_leaves = indexed_leaves.withColumn("position", F.col("position") - 1)
        lookup_join(indexed_leaves, widths, ["tree"]).write.parquet(f"{path}/level=0")
        for level in range(0, forest.top, stride):
            parents = forest._subtrees(level).select(
                "tree",
                F.col("parent").alias("position"),
                (F.shiftright(F.col("width") - 1, stride) + 1).alias("width"),
                F.element_at("tiers", -1)[0].alias("digest"),
            )
            parents.write.parquet(f"{path}/level={level + stride}")
        return forest

    def nodes(self, level: int, *extra_fields: str) -> DataFrame:
        """Read a persisted level. `extra_fields` are DDL definitions of additional leaf columns."""
        reader = self.spark.read.schema(", ".join([_NODE_SCHEMA, *extra_fields]))
        return reader.parquet(f"{self.path}/level={level}")

    def roots(self) -> DataFrame:
        return self.nodes(self.top).select("tree", "digest")

    def with_proofs(
        self, leaves: DataFrame, root_proofs: DataFrame | None = None
    ) -> DataFrame:
        """Add `root` and `proof` to materialised `leaves`, identified by `tree` and `position`.

        `root_proofs` optionally supplies, per `tree`, a `proof` that continues from its root, plus
        any extra columns. Proofs are built top-down, once per subtree, and only ancestor subtrees
        of `leaves` are recomputed. Proofs are attached to leaves after the final shuffle.
        """
        if root_proofs is None:
            root_proofs = self.roots().select(
                "tree", F.array().cast(_PROOF_TYPE).alias("proof")
            )
        proofs = (
            self.roots().withColumnRenamed("digest", "root").join(root_proofs, "tree")
        )
        if not self.top:
            return lookup_join(leaves, proofs, ["tree"])
        proofs = proofs.withColumn("position", F.lit(0).cast("long"))
        for level in reversed(range(0, self.top, self.stride)):
            parents = proofs.withColumnRenamed("position", "parent")
            subtree_keys = _ancestor_positions(leaves, level + self.stride).toDF(
                *_SUBTREE_KEY
            )
            subtrees = (
                self._subtrees(level, subtree_keys)
                .drop("width")
                .join(parents, _SUBTREE_KEY)
            )
            nodes = _ancestor_positions(leaves, level) if level else leaves
            steps = _subtree_proof(
                F.col("tiers"), (F.col("position") % 2**self.stride).cast("int")
            )
            proofs = (
                nodes.withColumn("parent", F.shiftright("position", self.stride))
                .join(subtrees.hint("merge"), _SUBTREE_KEY)
                .withColumn("proof", F.concat(steps, "proof"))
                .drop("parent", "tiers")
            )
        return proofs

    def _subtrees(self, level: int, subtree_keys: DataFrame | None = None) -> DataFrame:
        """Compute the subtrees directly above a persisted level, with their digests in `tiers`."""
        nodes = self.nodes(level).withColumn(
            "parent", F.shiftright("position", self.stride)
        )
        if subtree_keys is not None:
            nodes = nodes.join(subtree_keys, _SUBTREE_KEY, "left_semi")
        sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "digest")))
        base_tiers = nodes.groupBy(*_SUBTREE_KEY).agg(
            F.max("width").alias("width"), sorted_nodes["digest"].alias("base")
        )
        spans = F.lit([2**step for step in range(self.stride)])
        steps = F.filter(spans, lambda span: span < F.col("width"))
        tiers = F.aggregate(
            steps,
            F.array("base").cast("array<array<string>>"),
            lambda acc, _: F.array_append(acc, _hash_pairs(F.element_at(acc, -1))),
        )
        return base_tiers.select(*_SUBTREE_KEY, "width", tiers.alias("tiers"))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _ancestor_positions(leaves: DataFrame, level: int) -> DataFrame:
    return leaves.select(
        "tree", F.shiftright("position", level).alias("position")
    ).distinct()


def _hash_pairs(tier: Column) -> Column:
    def hash_pair(index: Column) -> Column:
        return F.sha2(
            F.concat_ws("", F.get(tier, 2 * index), F.get(tier, 2 * index + 1)), 256
        )

    return F.transform(indices(F.shiftright(F.size(tier) + 1, 1)), hash_pair)


def _subtree_proof(tiers: Column, offset: Column) -> Column:
    """Return the proof steps from the node at `offset` in the bottom tier to the subtree root."""

    def build_step(height: Column) -> Column:
        position = F.call_function("shiftright", offset, height)
        sibling = F.coalesce(F.get(tiers[height], position.bitwiseXOR(1)), F.lit(""))
        is_right_child = position % 2 == 1
        return F.struct(
            F.when(is_right_child, sibling).otherwise("").alias("left"),
            F.when(is_right_child, "").otherwise(sibling).alias("right"),
        )

    return F.transform(indices(F.size(tiers) - 1), build_step)
