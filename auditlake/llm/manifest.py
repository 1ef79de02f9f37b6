"""Dataset manifests: a Merkle root that commits to every row, with an inclusion proof per row.

    {path}/rows/level={n}/      one Merkle tree over the rows of each group, such as a language
    {path}/groups/level={n}/    one tree over the group roots (subroots)
    {path}/manifest.json        the root and the settings; written last

Each group can be released and verified independently. Once the root is published, anyone with a row
and its proof can verify that the dataset contained that exact row, without access to other rows.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.json_parsing import identifier
from auditlake.llm.merkle_trees import Forest, compute_root_from_proof
from auditlake.llm.steps import stored, stored_meanwhile
from auditlake.operators.joins import lookup_join
from auditlake.storage.folders import Folder, new_temp_path

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUMMARY_FILENAME = "manifest.json"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `{bytes}:{value}`, or `-` if null."""
    values = (F.col(identifier(name)).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value), F.lit(":"), value) for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


class Manifest:
    """Reader for a manifest written to `path` by `build_manifest`."""

    def __init__(self, spark: SparkSession, path: str):
        summary = json.loads(Folder(spark, path).read_text(_SUMMARY_FILENAME))
        self.root: str | None = summary["root"]
        self.fields: list[str] = summary["fields"]
        self._rows, self._groups = (
            Forest(spark, f"{path}/{name}", summary["stride"], summary["tops"][name])
            for name in ("rows", "groups")
        )

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return `doc_id, leaf, subroot, root, proof` per row, optionally filtered to `ids`."""
        leaves = self._leaves()
        if ids is not None:
            leaves = stored(leaves.join(ids.select("doc_id"), "doc_id", "left_semi"))
        return self._proved(leaves).select("doc_id", "leaf", "subroot", "root", "proof")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of `docs`, returning the `proofs` columns, `folded_root` and `verified`.

        The root is recomputed from the row's digest and the proof of the first leaf with the same
        digest, falling back to the first leaf with the same `doc_id`. Unmatched rows get nulls and
        fail verification.
        """
        leaves = self._leaves()
        first_leaf = F.min(F.struct("tree", "position", "leaf"))
        by_digest = leaves.groupBy(F.col("leaf").alias("presented")).agg(
            first_leaf.alias("equal")
        )
        by_doc_id = leaves.groupBy("doc_id").agg(first_leaf.alias("namesake"))
        rows = docs.select(_doc_id(), leaf_digest(self.fields).alias("presented"))
        rows = lookup_join(
            lookup_join(rows, by_digest, ["presented"], "left"),
            by_doc_id,
            ["doc_id"],
            "left",
        )
        rows = rows.withColumn("place", F.coalesce("equal", "namesake"))
        rows = stored(rows.select("doc_id", "presented", "place.*"))

        is_matched = F.col("leaf").isNotNull()
        rows_with_proofs = self._proved(rows.filter(is_matched))
        return (
            rows_with_proofs.unionByName(
                rows.filter(~is_matched), allowMissingColumns=True
            )
            .withColumn(
                "folded_root",
                compute_root_from_proof(F.col("presented"), F.col("proof")),
            )
            .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root")
            .withColumn(
                "verified", is_matched & (F.col("folded_root") == F.col("root"))
            )
        )

    def _leaves(self) -> DataFrame:
        nodes = self._rows.nodes(0, "doc_id bigint")
        return nodes.select("tree", "position", "doc_id", F.col("digest").alias("leaf"))

    def _proved(self, leaves: DataFrame) -> DataFrame:
        groups = self._groups.with_proofs(self._groups.nodes(0, "name string"))
        group_proofs = groups.select(F.col("name").alias("tree"), "proof")
        row_proofs = self._rows.with_proofs(leaves, group_proofs).withColumnRenamed(
            "root", "subroot"
        )
        return row_proofs.withColumn("root", F.lit(self.root).cast("string"))


def build_manifest(
    docs: DataFrame,
    path: str | None = None,
    group: str = "lang",
    fields: Sequence[str] = DOCUMENT_FIELDS,
    stride: int = 4,
) -> Manifest:
    """Hash the `fields` of each row and write every `stride`th level of the Merkle trees.

    Within a `group`, leaves are sorted by `doc_id` (nulls first), then by digest. Groups are sorted
    by their UTF-8 bytes (nulls first). Null and empty values hash differently, duplicate rows each
    get a leaf, other columns are ignored, and empty input has no root. Texts are never shuffled:
    each is hashed in full on read, which needs twice its size in memory. `path` must be a new
    location and defaults to a temporary path in the shared folder.
    """
    if not 1 <= stride <= 10:
        raise ValueError(
            "a subtree has to fit into a row, so the stride lies between 1 and 10"
        )
    spark = docs.sparkSession
    folder = Folder(spark, path or new_temp_path(spark, "manifest"))
    tree_key = F.coalesce(F.concat(F.lit(":"), F.col(identifier(group))), F.lit(""))
    digests = docs.select(
        tree_key.alias("tree"), _doc_id(), leaf_digest(fields).alias("digest")
    )
    with stored_meanwhile(digests) as leaves:
        row_forest = Forest.grow(
            leaves, ["doc_id", "digest"], f"{folder.path}/rows", stride
        )
    subroots = (
        row_forest.roots()
        .withColumnRenamed("tree", "name")
        .withColumn("tree", F.lit(""))
    )
    group_forest = Forest.grow(
        stored(subroots), ["name"], f"{folder.path}/groups", stride
    )

    root_row = group_forest.roots().first()
    summary = {
        "root": root_row and root_row.digest,
        "fields": list(fields),
        "stride": stride,
        "tops": {"rows": row_forest.top, "groups": group_forest.top},
    }
    folder.write_text(_SUMMARY_FILENAME, json.dumps(summary))
    return Manifest(spark, folder.path)


def _doc_id() -> Column:
    return F.col("doc_id").cast("long")
