import random
import re
from itertools import combinations

import pytest

from auditlake.llm.decontamination import drop_contaminated, find_leaks
from auditlake.llm.jobs import benchmark_leaks
from auditlake.llm.simhash import find_near_windows, window_fingerprints
from auditlake.llm.steps import stored
from auditlake.llm.tables import read_table
from tests.comparing import assert_rows, rows, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_runs_in_the_jvm,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )


def weighted_jaccard(left: str, right: str) -> float:
    a, b = (
        {" ".join(words[pos : pos + 5]) for pos in range(len(words) - 4)}
        for words in (left.split(), right.split())
    )
    return sum(map(len, a & b)) / sum(map(len, a | b))


def test_window_fingerprints_match_reference_simhash(spark):
    hashes = [random.Random(seed).randrange(-(2**63), 2**63) for seed in range(61)]
    hashes_df = make_df(spark, [(hashes,)], "hashes array<bigint>")

    def simhash(window):
        bit_counts = [sum(value >> bit & 1 for value in window) for bit in range(64)]
        return sum(
            (2 * count > len(window)) << bit for bit, count in enumerate(bit_counts)
        )

    expected = [
        (start, stride * n_tiles, simhash(hashes[start : start + stride * n_tiles]))
        for stride in (2, 8)
        for n_tiles in (3, 4, 5, 6)
        for start in range(0, 61 - stride * n_tiles + 1, stride)
    ]
    actual = rows(window_fingerprints(hashes_df, [2, 8], [3, 4, 5, 6]))
    assert_rows(
        [(start, size, value % 2**64) for start, size, value in actual], expected
    )


@pytest.mark.parametrize(
    ("max_index_rows", "is_shuffled"), [(68, False), (4, False), (3, True)]
)
def test_index_finds_all_fingerprints_within_hamming_radius_in_one_scan(
    spark, max_index_rows, is_shuffled
):
    rng = random.Random(0)
    fingerprint = -0x123456789ABCDEF
    schema = "size int, fingerprint long"

    def flip_bits(n_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(63), n_bits))

    matching = {(12, flip_bits(7)) for _ in range(2000)}
    non_matching = [(16, fingerprint), *((12, flip_bits(8)) for _ in range(200))]
    probes_df = stored(make_df(spark, [*matching, *non_matching], schema))
    matches_df = find_near_windows(
        probes_df, make_df(spark, [(12, fingerprint)], schema), 7, max_index_rows
    )
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[size#", plan)) == 1
    assert ("SortMergeJoin" in plan) == is_shuffled
    assert_rows(matches_df.distinct(), [(*probe, fingerprint) for probe in matching])


def test_finds_exact_matches_at_any_length_and_offset(spark):
    items = {
        n: " ".join(f"w{n}x{i}" for i in range(n)) for n in [*range(1, 40), 62, 63, 130]
    }
    cases = [(n, offset) for n in items for offset in range(min(n, 32))]
    docs = [
        (i, f"{prose(i, offset)} {items[n]} {prose(n, i % 3)}")
        for i, (n, offset) in enumerate(cases)
    ]
    leaks_df = find_leaks(
        documents(spark, docs),
        benchmark(spark, items.items()),
        radius=3,
        max_index_rows=3000,
    )
    assert_runs_in_the_jvm(leaks_df)
    expected = [(i, n, 1.0, offset, offset + n) for i, (n, offset) in enumerate(cases)]
    assert_rows(leaks_df.drop("text_hash"), expected)


def test_finds_single_word_substitutions_with_high_recall(spark):
    words = prose(1, 60).split()
    variants = [
        " ".join([*words[:pos], "other", *words[pos + 1 :]]) for pos in range(60)
    ]
    docs = [
        (pos, f"{prose(pos, pos % 8)} {variant}")
        for pos, variant in enumerate(variants)
    ]
    similar_ids = {
        pos
        for pos, variant in enumerate(variants)
        if weighted_jaccard(prose(1, 60), variant) >= 0.8
    }
    leaks_df = find_leaks(documents(spark, docs), benchmark(spark, [(1, prose(1, 60))]))
    detected_ids = set(values(leaks_df, "doc_id"))
    assert (
        detected_ids <= similar_ids
        and len(detected_ids) >= 0.95 * len(similar_ids) > 45
    )


def test_recall_on_edited_items_is_close_to_brute_force(spark):
    edits = {
        "swapped": lambda words, pos: [*words[:pos], "other", *words[pos + 1 :]],
        "inserted": lambda words, pos: [*words[:pos], "other", *words[pos:]],
        "deleted": lambda words, pos: words[:pos] + words[pos + 1 :],
        "three inserted": lambda words, pos: [
            *words[:pos],
            "one",
            "more",
            "thing",
            *words[pos:],
        ],
        "beginning": lambda words, _: words[: len(words) * 88 // 100],
        "ending": lambda words, _: words[len(words) * 12 // 100 :],
    }
    rng = random.Random(0)
    items = {i: prose(-i, 10 + i % 70) for i in range(1, 141)}
    cases = []
    for item_id, item in items.items():
        for name, edit in edits.items():
            variant = " ".join(edit(item.split(), rng.randrange(len(item.split()))))
            prefix, suffix = (
                prose(rng.getrandbits(30), rng.randrange(9)) for _ in range(2)
            )
            cases.append((name, item_id, f"{prefix} {variant} {suffix}".split()))
    docs_df = documents(
        spark, [(i, " ".join(words)) for i, (*_, words) in enumerate(cases)]
    )
    leaks = rows(find_leaks(docs_df, benchmark(spark, items.items())).drop("text_hash"))

    for doc_id, item_id, similarity, start, end in leaks:
        passage = " ".join(cases[doc_id][2][start:end])
        assert (
            0.8
            <= similarity
            == pytest.approx(weighted_jaccard(passage, items[item_id]))
        )
    detected_ids = {leak[0] for leak in leaks}
    hits_by_edit = {name: [] for name in edits}
    for doc_id, (name, item_id, words) in enumerate(cases):
        length_cutoff = len(items[item_id].split()) * 2 // 3
        spans = (
            (a, b)
            for a, b in combinations(range(len(words) + 1), 2)
            if b - a > length_cutoff
        )
        if any(
            weighted_jaccard(" ".join(words[a:b]), items[item_id]) >= 0.8
            for a, b in spans
        ):
            hits_by_edit[name].append(doc_id in detected_ids)
    for name, hits in hits_by_edit.items():
        assert sum(hits) >= 0.9 * len(hits) > 30, name


def test_decontamination_handles_edits_nulls_and_duplicates(spark):
    item = prose(1, 60)
    words = item.split()
    near_match = " ".join([*words[:30], "other", *words[31:]])
    non_match = " ".join(words[:30] + words[:29:-1])
    contaminated_rows = [
        (1, f"Q: {', '.join(words).upper()}?"),
        (2, f"{prose(2, 7)} {near_match}"),
        *[(3, f"{item} {item}")] * 2,
        (None, item),
        (4, f"{prose(4, 100_000)} {item}"),
        (5, " ".join(words[2:])),
    ]
    clean_rows = [
        (3, prose(3, 99)),
        (None, prose(5, 99)),
        (6, non_match),
        (7, None),
        *[(8, "")] * 2,
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = benchmark(spark, [(None, item), (None, item), (1, None), (2, "?!")])
    leaks_df = stored(find_leaks(docs_df, benchmark_df))
    assert_rows(
        leaks_df.drop("text_hash", "item_id"),
        [
            (1, 1.0, 1, 61),
            (2, weighted_jaccard(item, near_match), 7, 67),
            (3, 1.0, 0, 60),
            (None, 1.0, 0, 60),
            (4, 1.0, 100_000, 100_060),
            (5, weighted_jaccard(item, contaminated_rows[-1][1]), 0, 58),
        ],
    )
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert_conflicting_columns_preserved(clean_df)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "ba ne")]), ([(1, "ba ne")], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    docs_df = documents(spark, docs)
    clean_df = drop_contaminated(docs_df, find_leaks(docs_df, benchmark(spark, items)))
    assert rows(clean_df, "doc_id", "text") == docs


def test_job_flags_documents_containing_benchmark_items(spark, data_dir):
    def normalize_and_pad(text):
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    items = set(
        map(normalize_and_pad, values(read_table(spark, data_dir, "benchmark"), "text"))
    ) - {"  "}
    docs = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, any(map(normalize_and_pad(text).__contains__, items)))
        for doc_id, text in docs
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_rows(
        benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"), expected
    )
