import hashlib
import random
import re
from collections import Counter
from itertools import batched
from unittest.mock import patch

import pytest

from auditlake.llm.jobs import duplicated_bytes
from auditlake.llm.suffix_dedup import (
    duplicated_spans,
    find_duplicates,
    remove_duplicates,
)
from auditlake.llm.suffix_index import IndexSettings, SuffixIndex
from auditlake.llm.suffix_sampling import sample_suffixes
from auditlake.llm.tables import read_table
from auditlake.storage.folders import Folder
from tests.comparing import assert_rows, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    prose,
)


def brute_force_dedup(docs: list[tuple], min_bytes: int) -> list[tuple]:
    """Return `(doc_id, spans, kept)` per document by counting substrings at every byte offset."""

    def windows(data: bytes):
        return (
            data[offset : offset + min_bytes]
            for offset in range(len(data) - min_bytes + 1)
        )

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(window for _, data in encoded for window in windows(data))
    results = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for offset, window in enumerate(windows(data)):
            if counts[window] > 1:
                mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        kept_bytes = bytes(
            byte for byte, masked in zip(data, mask, strict=True) if not masked
        )
        results.append((doc_id, spans, kept_bytes))
    return results


def assert_matches_brute_force(docs_df, spans, docs, min_bytes) -> None:
    actual = remove_duplicates(docs_df, spans).select("doc_id", "removal.*")
    assert_rows(actual, brute_force_dedup(docs, min_bytes))


def make_overlapping_docs(seed: int, count: int) -> list[tuple]:
    """Generate documents with passages of varying length repeated within and across them."""
    rng = random.Random(seed)
    texts = [prose(seed, 300)]
    for i in range(count):
        source = rng.choice(texts)
        new_text = prose(seed + i + 1, rng.randrange(60))
        start = rng.randrange(len(source))
        repeated = new_text[: rng.randint(1, 160)] * rng.randint(0, 5)
        excerpt = source[start : start + rng.choice([150, 199, 200, 201, 260, 900])]
        texts.append(
            rng.choice(
                [
                    f"{new_text}|{excerpt}{repeated}",
                    apply_random_edits(source, i, 4) + ".",
                ]
            )
        )
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("min_bytes", "depth", "batches"), [(200, 48, 3), (31, 8, 2), (20, 20, 1)]
)
def test_spans_match_brute_force(spark, min_bytes, depth, batches):
    rng = random.Random(0)
    docs = make_overlapping_docs(min_bytes, 80)
    docs += [(100 + n, "".join(rng.choices("ab", [9, 1], k=500))) for n in range(20)]
    docs_df = documents(spark, docs)
    assert_matches_brute_force(
        docs_df, find_duplicates(docs_df, min_bytes, depth, batches), docs, min_bytes
    )


def test_index_finds_cross_batch_duplicates_and_merges_levels_in_powers_of_two(
    spark, out
):
    texts = [prose(n, 700) for n in range(7)]
    docs = [(n, text + texts[n // 2][500:800]) for n, text in enumerate(texts)]
    level_history = []
    for row in docs:
        index = SuffixIndex(Folder(spark, out), IndexSettings(buckets=2))
        index.add(documents(spark, [row]))
        level_history.append([level.batch for level in index.levels])
    assert level_history == [[0], [1], [1, 2], [3], [3, 4], [3, 5], [3, 5, 6]]

    reopened = SuffixIndex(Folder(spark, out))
    docs_df = documents(spark, docs)
    assert_matches_brute_force(docs_df, duplicated_spans(docs_df, reopened), docs, 200)
    assert reopened.obsolete_paths() == [
        f"{out}/batch={n}/part=array" for n in (0, 1, 2, 4)
    ]
    with pytest.raises(ValueError, match="keeps them"):
        SuffixIndex(Folder(spark, out), IndexSettings(buckets=3))


def test_failed_batch_is_not_committed_and_can_be_retried(spark, out):
    docs = [(1, prose(1, 900)), (2, prose(1, 100))]
    index = SuffixIndex(Folder(spark, out), IndexSettings(buckets=2))
    index.add(documents(spark, docs[:1]))
    with patch.object(Folder, "move_to", side_effect=OSError), pytest.raises(OSError):
        index.add(documents(spark, docs[1:]))
    assert SuffixIndex(Folder(spark, out)).matches().isEmpty()
    index.add(documents(spark, docs[1:]))
    assert_matches_brute_force(
        documents(spark, docs),
        duplicated_spans(documents(spark, docs), index),
        docs,
        200,
    )


def test_handles_edge_case_rows(spark):
    duplicate = prose(1, 60)
    shared = prose(2, 60)
    long_text = prose(3, 40_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, duplicate),
        (4, duplicate),
    ]
    docs += [
        (None, f"é{shared}é"),
        (None, f"©{shared}è"),
        (5, "a" * 200),
        (6, "b" * 201),
    ]
    docs += [
        (7, "-" * 500_000),
        (8, long_text),
        (9, long_text[60_000:70_000]),
        (10, prose(4, 60)),
    ]
    docs += [(11, prose(4, 60)[:150]), (12, prose(4, 60)[150:300])]
    docs_df = documents(spark, docs)
    spans = find_duplicates(docs_df, batches=2)
    assert_matches_brute_force(docs_df, spans, docs, 200)

    trimmed = remove_duplicates(
        docs_df.withColumn("original", docs_df.text), spans, report="spans"
    )
    assert_conflicting_columns_preserved(trimmed)
    for original, text, removed_spans in rows(
        trimmed, "original", "text", "spans_.spans"
    ):
        gaps = batched(
            [0, *(offset for span in removed_spans for offset in span.values()), None],
            2,
        )
        segments = (
            original.encode()[start:end].decode(errors="ignore") for start, end in gaps
        )
        assert text == (original and "".join(segments))
    assert find_duplicates(documents(spark, []), batches=2).isEmpty()


def test_suffix_sampling_is_sparse_even_for_repetitive_text(spark):
    texts = [prose(1, 30_000), "=" * 200_000, "ab" * 100_000]
    suffixes = sample_suffixes(documents(spark, enumerate(texts)), 200, 48)
    counts = dict(rows(suffixes.groupBy("doc_id").count()))
    assert counts[0] < len(texts[0]) / 60 and counts[1] + counts[2] < 1000


def test_job_matches_brute_force(spark, tiny_dir):
    docs = rows(read_table(spark, tiny_dir, "documents"), "doc_id", "text")
    expected = []
    for doc_id, spans, kept_bytes in brute_force_dedup(docs, 200):
        n_removed = sum(span["end"] - span["start"] for span in spans)
        digest = hashlib.sha256(kept_bytes)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                digest.hexdigest(),
            )
        )
    assert_rows(duplicated_bytes(spark, tiny_dir), expected)
