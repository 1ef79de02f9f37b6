"""SimHash fingerprints of sliding windows, and an index for exact Hamming radius search.

Each of a fingerprint's 64 bits is set by majority vote of the window's hashes (Charikar, 2002).
The 64 vote counts are bit-sliced: the first long holds the lowest bit of every count, the next
holds the second bit, and so on, so a few bitwise operations add all 64 at once. Votes are summed
once per tile of a few hashes, and windows of different sizes are assembled from whole tiles.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.columns import large_literal
from auditlake.llm.steps import stored

_NUM_BLOCKS = 4
_BLOCK_BITS = 64 // _NUM_BLOCKS

# At this stride, a two-tile window is long enough to make false positives rare.
_WIDE_STRIDE = 4

# Bit slices of 64 vote counts, least significant first.
_Votes = list[Column]


def window_shapes(length: Column) -> tuple[Column, Column, Column]:
    """Return the stride and the full and short window tile counts for a passage of `length` hashes.

    The passage covers that many whole tiles at any offset in a text. The stride is the largest
    power of two that gives at least three tiles, so there are at most six. However, halving the
    stride doubles the work on the corpus, so a passage that more than covers two wide tiles uses
    the wide stride. The short window can avoid an edit or fit inside a partial quote.
    """
    stride = F.pow(
        F.lit(2), F.greatest(F.length(F.bin(length + 1)) - 3, F.lit(0))
    ).cast("int")
    stride = F.greatest(stride, F.when(length >= 3 * _WIDE_STRIDE, _WIDE_STRIDE))
    tiles = ((length + 1) / stride).cast("int") - 1
    short_tiles = F.when((stride >= _WIDE_STRIDE) & (tiles == 3), 2).otherwise(
        F.least(tiles, F.lit(3))
    )
    return stride, tiles, short_tiles


def window_fingerprints(
    texts: DataFrame, strides: Sequence[int], tile_counts: Sequence[int]
) -> DataFrame:
    """Explode the `hashes` array into `start, size, fingerprint` rows, without a shuffle.

    One window per tile count starts at every multiple of each stride, provided it fits in the text.
    Windows shared by two strides are emitted once.
    """
    other_columns = [name for name in texts.columns if name != "hashes"]
    max_stride, counts = max(strides), range(min(tile_counts), max(tile_counts) + 1)
    tile_offsets = range(counts[-1])
    shifted_tiles = (
        F.slice("tiles", 1 + i, F.size("tiles")).alias(f"tile_{i}")
        for i in tile_offsets
    )
    runs = F.posexplode(F.arrays_zip(*shifted_tiles)).alias("at", "run")
    windows = _compute_tile_votes(texts, other_columns, strides).select(
        *other_columns, "stride", "n_tiles", runs
    )

    def add_vote_columns(prefix: str, votes: _Votes) -> _Votes:
        """Project votes into named columns so that later sums do not repeat their expressions."""
        nonlocal windows
        columns = {f"{prefix}_{bit}": digit for bit, digit in enumerate(votes)}
        windows = windows.withColumns(columns)
        return [F.col(name) for name in columns]

    totals, fingerprints = [], []
    for i in tile_offsets:
        tile = _unpack_votes(F.col("run")[f"tile_{i}"], max_stride)
        votes = add_vote_columns(
            f"tile_{i}", [F.coalesce(digit, F.lit(0)) for digit in tile]
        )
        n_hashes = (i + 1) * max_stride
        totals = (
            add_vote_columns(
                f"sum_{i}", _add_votes(totals, votes)[: n_hashes.bit_length()]
            )
            if i
            else votes
        )
        if i + 1 in counts:
            fingerprints.append(_threshold_votes(totals, n_hashes // 2))

    tile_count = F.col("extra") + counts.start
    is_new = F.lit(True)
    for prev_stride, stride in pairwise(sorted(strides)):
        is_new &= (F.col("stride") != stride) | (
            tile_count > counts[-1] * prev_stride // stride
        )
    return (
        windows.select(
            "*", F.posexplode(F.array(*fingerprints)).alias("extra", "fingerprint")
        )
        .filter(is_new & (F.col("at") + tile_count <= F.col("n_tiles")))
        .select(
            *other_columns,
            (F.col("at") * F.col("stride")).alias("start"),
            (tile_count * F.col("stride")).alias("size"),
            "fingerprint",
        )
    )


def find_near_windows(
    probes: DataFrame, reference: DataFrame, radius: int, max_index_rows: int
) -> DataFrame:
    """Join probes to `reference` fingerprints of the same `size` within `radius` bits, as `near`.

    Two such fingerprints differ by at most `radius // 4` bits in one of their four blocks, so it is
    enough to match each block against its variants with up to that many bit flips (Norouzi, Punjani
    and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). A pair is returned
    once per matching block.

    `probes` is scanned once, and an index of more than `max_index_rows` fingerprints is never
    broadcast. Variants are expanded on the index side if it stays within that limit, and otherwise
    on the probe side. Both sides are shuffled only if even the unexpanded index is too large.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius // _NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    ]
    reference = stored(reference.select("size", "fingerprint").distinct())
    n_entries = reference.count() * _NUM_BLOCKS
    is_broadcast = n_entries <= max_index_rows
    index_keys = _explode_block_keys(reference)
    probe_keys = _explode_block_keys(probes)
    if is_broadcast and n_entries * len(flip_masks) > max_index_rows:
        probe_keys = _expand_bit_flips(probe_keys, flip_masks)
    else:
        index_keys = _expand_bit_flips(index_keys, flip_masks)

    index = stored(
        index_keys.groupBy("key").agg(F.collect_list("fingerprint").alias("filed"))
    )
    return (
        _prefilter_probes(probe_keys, index)
        .join(index.hint("broadcast" if is_broadcast else "merge"), "key")
        .select(*probes.columns, F.explode("filed").alias("near"))
        .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near"))) <= radius)
    )


def _explode_block_keys(windows: DataFrame) -> DataFrame:
    """Emit one row per fingerprint block, with a join `key` of the window size and that block."""

    def block_key(block: int) -> Column:
        bits = F.shiftright("fingerprint", block * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        size = F.shiftleft(
            F.col("size").cast("long"), _BLOCK_BITS + (_NUM_BLOCKS - 1).bit_length()
        )
        return size.bitwiseOR(block << _BLOCK_BITS).bitwiseOR(bits)

    return windows.withColumn(
        "key", F.explode(F.array(*map(block_key, range(_NUM_BLOCKS))))
    )


def _expand_bit_flips(blocks: DataFrame, flip_masks: list[int]) -> DataFrame:
    variants = blocks.withColumn(
        "flip", F.explode(large_literal(flip_masks, "array<bigint>"))
    )
    return variants.withColumn("key", F.col("key").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )


def _prefilter_probes(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Keep the probes whose `key` is in the index, using a 32 KB bitmap per window size.

    Unlike the index, the bitmap fits in the CPU cache.
    """
    bitmap = index.groupBy(F.expr("shiftright(key, 6) AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
    )
    has_entry = F.expr("shiftright(key, 6) = word AND getbit(bits, int(key & 63)) = 1")
    return probes.join(F.broadcast(bitmap), has_entry, "left_semi")


def _compute_tile_votes(
    texts: DataFrame, other_columns: list[str], strides: Sequence[int]
) -> DataFrame:
    """Return one row per text and `stride`, with the votes of its `n_tiles` whole `tiles`.

    Each level is summed from the one below. Votes of narrower tiles are then scaled up to the
    weight of the widest, so the same formula works for all strides.
    """
    texts = texts.withColumnRenamed("hashes", "tiles_1")
    max_stride = max(strides)
    for power in range(1, max_stride.bit_length()):
        half = 1 << power - 1
        texts = texts.withColumn(
            f"tiles_{2 * half}", _merge_tile_pairs(F.col(f"tiles_{half}"), half)
        )

    def build_level(stride: int) -> Column:
        tiles = F.col(f"tiles_{stride}")
        zeros = [F.lit(0).cast("long")] * (
            max_stride.bit_length() - stride.bit_length()
        )
        scaled = F.transform(
            tiles, lambda tile: _pack_votes(zeros + _unpack_votes(tile, stride))
        )
        return F.struct(
            F.lit(stride).alias("stride"),
            F.size(tiles).alias("n_tiles"),
            (scaled if zeros else tiles).alias("tiles"),
        )

    return texts.select(*other_columns, F.inline(F.array(*map(build_level, strides))))


def _merge_tile_pairs(tiles: Column, stride: int) -> Column:
    """Sum the votes of adjacent tile pairs into tiles of twice the stride."""

    def every_other(first: int) -> Column:
        last = F.size(tiles) - 2 + first
        return F.transform(F.sequence(F.lit(first), last, F.lit(2)), lambda i: tiles[i])

    def merge_pair(left: Column, right: Column) -> Column:
        return _pack_votes(
            _add_votes(_unpack_votes(left, stride), _unpack_votes(right, stride))
        )

    pairs = F.zip_with(every_other(0), every_other(1), merge_pair)
    return F.when(F.size(tiles) > 1, pairs).otherwise(F.array())


def _pack_votes(votes: _Votes) -> Column:
    return F.struct(*(digit.alias(f"digit_{bit}") for bit, digit in enumerate(votes)))


def _unpack_votes(tile: Column, n_hashes: int) -> _Votes:
    if n_hashes == 1:
        return [tile]
    return [tile[f"digit_{bit}"] for bit in range(n_hashes.bit_length())]


def _add_votes(longer: _Votes, shorter: _Votes) -> _Votes:
    """Add two sets of bit-sliced vote counts with a ripple-carry adder."""
    digits = [longer[0].bitwiseXOR(shorter[0])]
    carry = longer[0].bitwiseAND(shorter[0])
    for a, b in zip(longer[1:], shorter[1:], strict=False):
        digits.append(a.bitwiseXOR(b).bitwiseXOR(carry))
        carry = a.bitwiseAND(b).bitwiseOR(a.bitwiseOR(b).bitwiseAND(carry))
    for a in longer[len(shorter) :]:
        digits.append(a.bitwiseXOR(carry))
        carry = a.bitwiseAND(carry)
    return [*digits, carry]


def _threshold_votes(votes: _Votes, threshold: int) -> Column:
    """Return a long with a bit set wherever the vote count exceeds `threshold`."""
    is_above = F.lit(0).cast("long")
    for bit, digit in enumerate(votes):
        is_above = (
            digit.bitwiseAND(is_above)
            if threshold >> bit & 1
            else digit.bitwiseOR(is_above)
        )
    return is_above
