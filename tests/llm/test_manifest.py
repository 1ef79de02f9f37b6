import hashlib
from collections import defaultdict
from itertools import batched
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from auditlake.llm.manifest import Manifest, build_manifest
from auditlake.llm.merkle_trees import compute_root_from_proof
from tests.comparing import assert_rows, rows, values
from tests.llm.corpora import assert_runs_in_the_jvm, make_df, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(level: list[str]) -> tuple[str, list[list[dict]]]:
    """Build every level of a Merkle tree and return the root and each leaf's inclusion proof."""
    proofs, height = [[] for _ in level], 0
    while len(level) > 1:
        pairs = list(batched(level, 2))
        for leaf_index, proof in enumerate(proofs):
            pair_index, side = divmod(leaf_index >> height, 2)
            siblings = pairs[pair_index][:side], pairs[pair_index][side + 1 :]
            proof.append(
                dict(zip(("left", "right"), map("".join, siblings), strict=True))
            )
        level, height = [sha256_hex(*pair) for pair in pairs], height + 1
    return level[0], proofs


def brute_force_proofs(docs: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in docs:
        groups[row[2] is not None, (row[2] or "").encode()].append(
            (row[0] is not None, row[0], leaf_hash(row))
        )
    sorted_groups = [sorted(group) for _, group in sorted(groups.items())]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in group]) for group in sorted_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs, strict=True
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs, strict=True)
    ]


def make_corpus(**sizes: int) -> list[tuple]:
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        (n * 37 % 1009 - 9, "web", lang, n, f"text {n}") for n, lang in enumerate(langs)
    ]


def table(spark, docs):
    return with_conflicting_columns(make_df(spark, docs, SCHEMA)).withColumns(
        dict.fromkeys(
            ("tree", "position", "digest", "leaf", "root", "proof"), F.lit("mine")
        )
    )


@pytest.mark.parametrize(
    ("stride", "levels"), [(2, [0, 2, 4, 6]), (3, [0, 3, 6]), (8, [0, 8])]
)
def test_proofs_from_strided_levels_match_full_tree(spark, out, stride, levels):
    docs = make_corpus(a=1, b=2, c=3, d=8, e=9, f=16, g=17, h=45, i=1)
    proofs = build_manifest(table(spark, docs), out, stride=stride).proofs()
    assert_rows(proofs, brute_force_proofs(docs))
    assert sorted(int(path.name[6:]) for path in Path(out, "rows").iterdir()) == levels
    assert_runs_in_the_jvm(proofs)


def test_reloaded_manifest_proves_selected_rows_and_detects_modified_rows(spark, out):
    docs = make_corpus(en=40, fr=3)
    build_manifest(table(spark, docs), out)
    manifest = Manifest(spark, out)
    expected = brute_force_proofs(docs)
    proofs = manifest.proofs(
        make_df(spark, [(expected[20][0],), (5000,)], "doc_id bigint")
    )
    assert rows(proofs) == [expected[20]]
    assert rows(
        proofs.select(compute_root_from_proof(F.col("leaf"), F.col("proof")))
    ) == [(manifest.root,)]

    modified = [
        (*docs[1][:4], "other"),
        (*docs[2][:2], "fr", *docs[2][3:]),
        (5000, *docs[3][1:]),
    ]
    result = manifest.verify(table(spark, [docs[0], *modified]))
    assert_rows(
        result.select("doc_id", "leaf", "verified"),
        [
            *((row[0], leaf_hash(row), row is docs[0]) for row in docs[:3]),
            (5000, None, False),
        ],
    )


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None, None, None, None),
        (2, "", "", 0, ""),
        (3, "-", "😀", -1, "é" * 500_000),
        (4, "1:a", "￿", 1, "b"),
        *[(None, "web", "en", 1, text) for text in "ab"],
        *[(5, "web", "en", 1, text) for text in "abb"],
    ]
    manifest = build_manifest(table(spark, docs))
    assert_rows(manifest.proofs(), brute_force_proofs(docs))
    assert values(manifest.verify(table(spark, docs)), "verified") == [True] * len(docs)


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    (row,) = docs = make_corpus(en=1)
    assert rows(build_manifest(table(spark, docs)).proofs()) == [
        (row[0], *[leaf_hash(row)] * 3, [])
    ]
    empty = build_manifest(table(spark, []))
    assert empty.root is None and values(
        empty.verify(table(spark, docs)), "verified"
    ) == [False]
