"""Apply a chat template to conversations, producing one training example per participant."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.columns import text_or_empty
from auditlake.llm.steps import broadcast_if_small, stored
from auditlake.operators.ordered import with_running_aggregate

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ("is_unnumbered", "turn", "turn_hash")

# Estimated size of a turn beyond its speaker and text. Also bounds the number of turns per chunk.
_TURN_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markup, ChatML by default. In `user`, `{}` is a placeholder for the speaker's name.

    `reserved` is the prefix of every special token. It is replaced with `escaped` in names and
    texts so that a speaker cannot inject a fake turn.
    """

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name={}\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: str = "<|"
    escaped: str = "<\\|"


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate | None = None,
    piece_bytes: int = 256 * 1024,
) -> DataFrame:
    """Render each conversation once per participant, with them as assistant and the rest as users.

    `turns` has `conv_id, turn, role, text`, and `speaker_col` names the speaker column. The result
    has `conv_id, offset, perspective, n_turns`, the rendered `text`, and the loss mask in
    `loss_spans`: the `[start, end)` code point range of each assistant turn's text and end token.

    Output is split into chunks of about `piece_bytes`, plus one turn of any length, so a
    conversation need not fit in one task. Concatenating chunks in `offset` order gives the full
    text, which offsets and spans refer to. Chunk size does not affect texts, masks or participants.

    Turns with the `system` role remain system turns, and turns with a null speaker are attributed
    to the user `unknown`. Neither counts as a participant, so a conversation with only such turns
    produces no rows, as does empty input. Null text is treated as empty, rows are deduplicated,
    null turn numbers sort last, and ties are broken by content hash. Rows with a null `conv_id`
    form one conversation. Other columns are ignored.
    """
    template = template or ChatTemplate()
    turns = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.col("role").eqNullSafe(SYSTEM_ROLE).alias("is_system"),
        F.col(speaker_col).cast("string").alias("speaker"),
        text_or_empty().alias("text"),
    ).withColumn("turn_hash", F.xxhash64("is_system", "speaker", "text"))
    sizes = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(_turn_size_bytes()).alias("size")
    )
    oversized_ids = stored(sizes.filter(F.col("size") > piece_bytes).drop("size"))
    if oversized_ids.isEmpty():
        return _render_views(_conversation_views(turns), template)
    oversized_ids = broadcast_if_small(oversized_ids)
    join_condition = F.expr("conv_id <=> long_id")
    views = _conversation_views(
        turns.join(oversized_ids, join_condition, "left_anti")
    ).unionByName(
        _chunked_views(
            turns.join(oversized_ids, join_condition, "left_semi"),
            template,
            piece_bytes,
        )
    )
    return _render_views(views, template)


def _conversation_views(turns: DataFrame) -> DataFrame:
    """Collect each conversation's `turns` into one row per `perspective`."""
    speakers = F.array_distinct(F.array_compact(F.transform("turns", _participant)))
    conversations = turns.groupBy("conv_id").agg(
        F.collect_set(_turn_struct()).alias("turns")
    )
    offset = F.lit(0).cast("long").alias("offset")
    return conversations.select("*", F.explode(speakers).alias("perspective"), offset)


def _chunked_views(
    turns: DataFrame, template: ChatTemplate, piece_bytes: int
) -> DataFrame:
    """Like `_conversation_views`, but per chunk. Chunks and offsets depend only on turn lengths."""

    def rendered_length(perspective: Column) -> Column:
        segment = _render_turn(_turn_struct(), perspective, template)
        return F.length(F.concat(segment["header"], segment["body"])) + len(
            template.separator
        )

    base_length = rendered_length(F.lit(None))
    join_key = F.struct("conv_id", *_TURN_ORDER).alias("key")
    turn_sizes = turns.select(
        *("conv_id", *_TURN_ORDER),
        _participant(_turn_struct()).alias("perspective"),
        _turn_size_bytes().alias("size"),
        base_length.alias("length"),
        (rendered_length(F.col("speaker")) - base_length).alias("own_change"),
    ).distinct()
    turn_layout = with_running_aggregate(
        turn_sizes, ["conv_id"], _TURN_ORDER, "end", F.col("size")
    )
    chunk_index = F.floor((F.col("end") - F.col("size")) / piece_bytes).alias("number")
    turn_layout = stored(
        turn_layout.withColumn("piece", F.struct("conv_id", chunk_index))
    )
    grouped = (
        turns.withColumn("key", join_key)
        .join(turn_layout.select(join_key, "piece"), "key")
        .groupBy("piece")
    )
    chunks = grouped.agg(F.collect_set(_turn_struct()).alias("turns"))
    return chunks.join(
        _chunk_offsets(turn_layout, len(template.separator)), "piece"
    ).drop("piece")


def _chunk_offsets(turn_layout: DataFrame, separator_length: int) -> DataFrame:
    """Compute each chunk's offset per participant. A chunk starts at its leading separator."""
    lengths = turn_layout.groupBy("piece").agg(F.sum("length").alias("length"))
    length_deltas = turn_layout.groupBy("piece", "perspective").agg(
        F.sum("own_change").alias("change")
    )
    participants = (
        turn_layout.select("conv_id", "perspective")
        .dropna(subset="perspective")
        .distinct()
    )
    views = lengths.join(participants, F.expr("piece.conv_id <=> conv_id"))
    views = views.join(length_deltas, ["piece", "perspective"], "left").fillna(
        0, "change"
    )
    view_window = Window.partitionBy("conv_id", "perspective").orderBy("piece")
    preceding_rows = view_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = (
        F.sum(F.col("length") + F.col("change")).over(preceding_rows) - separator_length
    )
    return views.select(
        "piece", "conv_id", "perspective", F.zeroifnull(offset).alias("offset")
    )


def _render_views(views: DataFrame, template: ChatTemplate) -> DataFrame:
    perspective = F.col("perspective")
    offset = F.col("offset")
    sorted_turns = F.sort_array("turns")
    segments = F.transform(
        sorted_turns, lambda turn: _render_turn(turn, perspective, template)
    )
    texts = F.transform(
        "segments", lambda segment: F.concat(segment["header"], segment["body"])
    )
    prefix = F.when(offset > 0, template.separator).otherwise("")
    spans = _loss_spans(
        F.col("segments"), offset + F.length(prefix), len(template.separator)
    )
    return views.withColumn("segments", segments).select(
        *("conv_id", "offset", "perspective"),
        F.size("segments").alias("n_turns"),
        F.concat(prefix, F.array_join(texts, template.separator)).alias("text"),
        spans.alias("loss_spans"),
    )


def _turn_struct() -> Column:
    return F.struct(*_TURN_ORDER, "is_system", "speaker", "text")


def _turn_size_bytes() -> Column:
    return (
        F.octet_length(F.concat_ws("", "speaker", "text")).cast("long")
        + _TURN_OVERHEAD_BYTES
    )


def _participant(turn: Column) -> Column:
    return F.when(~turn["is_system"], turn["speaker"])


def _render_turn(turn: Column, perspective: Column, template: ChatTemplate) -> Column:
    """Render a turn from the given participant's perspective."""

    def escape_reserved(text: Column) -> Column:
        return F.replace(text, F.lit(template.reserved), F.lit(template.escaped))

    is_assistant = _participant(turn) == perspective
    name = F.regexp_replace(
        F.coalesce(turn["speaker"], F.lit(UNKNOWN_SPEAKER)), r"\s+", "_"
    )
    before_name, after_name = template.user.split("{}")
    header = (
        F.when(turn["is_system"], template.system)
        .when(is_assistant, template.assistant)
        .otherwise(
            F.concat(F.lit(before_name), escape_reserved(name), F.lit(after_name))
        )
    )
    body = F.concat(escape_reserved(turn["text"]), F.lit(template.end))
    return F.struct(
        is_assistant.alias("is_own"), header.alias("header"), body.alias("body")
    )


def _loss_spans(
    segments: Column, start_offset: Column, separator_length: int
) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["offset"] + F.length(segment["header"])
        end = start + F.length(segment["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        with_span = F.array_append(acc["spans"], span)
        spans = F.when(segment["is_own"], with_span).otherwise(acc["spans"])
        return F.struct((end + separator_length).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:bigint,end:bigint>>")
    initial_acc = F.struct(start_offset.alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial_acc, accumulate_spans)["spans"]
