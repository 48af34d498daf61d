"""Format logged conversations for training, dropping those that are prefixes of longer ones.

A chat service that logs the full history on every request stores each conversation many times,
one turn longer each time. This module uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.spans import SPAN_LIST_TYPE
from wardstat.llm.workspace import Workspace

_HASH_HALVES = ("low", "high")
_SEGMENT_KEYS = ["conv_id", "stretch"]
# Width of the turn number range processed as one segment (the ``stretch`` column). Does not affect results.
_TURNS_PER_SEGMENT = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening + role + separator + text + closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Deduplicate conversations and render those that are not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Among identical
    conversations, the one with the smallest id is kept. The result has one row per conversation, except that
    those longer than ``part_turns`` turns are split into parts of that size to bound the row size. Columns:

    * ``conv_id``, the zero-based ``part`` index, and the part's ``n_turns``;
    * ``n_copies``: the number of logged conversations identical to this one, including itself;
    * ``text``, and ``loss_spans``: the code point ranges to train on, covering the trained role's texts
      and their closing markers.

    Conversations are compared by turn order, not by the turn numbers themselves. Rows with a null
    ``conv_id`` are dropped and duplicate rows count once. A null turn number sorts first, a null role
    becomes ``unknown`` and a null text becomes empty. Distinct rows that share a turn number are all kept,
    ordered by content hash.
    """
    turns = _prepare_turns(turns)
    maximal_segments = _find_maximal_segments(
        Workspace(turns.sparkSession).result(_prefix_hashes(turns))
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", *_HASH_HALVES, "role", "text"))
    ).alias("turns")
    segments = (
        turns.join(maximal_segments, _SEGMENT_KEYS)
        .groupBy(*maximal_segments.columns)
        .agg(sorted_turns)
    )
    is_single_part = F.col("is_alone") & (F.col("n_turns") <= part_turns)
    regrouped = (
        segments.filter(~is_single_part)
        .selectExpr("conv_id", "n_copies", "turns_before", "posexplode(turns)")
        .selectExpr(
            "conv_id",
            f"(turns_before + pos) DIV {part_turns} AS part",
            "n_copies",
            "col.*",
        )
        .groupBy("conv_id", "part", "n_copies")
        .agg(sorted_turns)
    )
    parts = (
        segments.filter(is_single_part)
        .selectExpr("conv_id", "0L AS part", "n_copies", "turns")
        .union(regrouped)
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join(
            F.transform("turns", lambda turn: F.concat(*_render_turn(turn, template))),
            "",
        ).alias("text"),
        _loss_spans(F.col("turns"), template).alias("loss_spans"),
    )


def _prepare_turns(turns: DataFrame) -> DataFrame:
    """Clean up nulls and add each turn's segment index and the two halves of its 128-bit content hash."""
    cleaned = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.floor(F.greatest("turn", F.lit(0)) / _TURNS_PER_SEGMENT).alias("stretch"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return cleaned.withColumns(
        {half: F.xxhash64(F.lit(half), "role", "text") for half in _HASH_HALVES}
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Hash the conversation prefix ending at each turn, flagging the full conversation as ``whole``.

    The rolling hash is a cumulative XOR of per-turn hashes of content and position in the conversation,
    computed within each segment and then carried across segments. It is therefore independent of the
    segment boundaries. No text is shuffled.
    """
    turn_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("turn", *_HASH_HALVES)
    segment_window = Window.partitionBy("conv_id").orderBy("stretch")
    prior_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)

    distinct_turns = turns.select(*_SEGMENT_KEYS, "turn", *_HASH_HALVES).distinct()
    numbered = distinct_turns.withColumn("position", F.row_number().over(turn_window))
    segment_sizes = numbered.groupBy(*_SEGMENT_KEYS).agg(
        F.max("position").alias("size")
    )
    offsets = segment_sizes.select(
        *_SEGMENT_KEYS,
        F.coalesce(F.sum("size").over(prior_window), F.lit(0)).alias("turns_before"),
        F.when(F.lead("stretch").over(segment_window).isNull(), F.col("size")).alias(
            "last_position"
        ),
    )
    ordinal = F.col("turns_before") + F.col("position")
    hashed = numbered.join(offsets, _SEGMENT_KEYS).withColumns(
        {half: F.xxhash64(ordinal, half) for half in _HASH_HALVES}
    )

    segment_hashes = hashed.groupBy(*_SEGMENT_KEYS).agg(
        *(F.bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    prior_hashes = segment_hashes.select(
        *_SEGMENT_KEYS,
        *(
            F.coalesce(F.bit_xor(half).over(prior_window), F.lit(0)).alias(
                f"carried_{half}"
            )
            for half in _HASH_HALVES
        ),
    )
    cumulative = (
        Window.partitionBy(*_SEGMENT_KEYS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return hashed.join(prior_hashes, _SEGMENT_KEYS).select(
        *_SEGMENT_KEYS,
        "position",
        "turns_before",
        F.col("position").eqNullSafe(F.col("last_position")).alias("whole"),
        *(
            F.bit_xor(half)
            .over(cumulative)
            .bitwiseXOR(F.col(f"carried_{half}"))
            .alias(half)
            for half in _HASH_HALVES
        ),
    )


def _find_maximal_segments(prefixes: DataFrame) -> DataFrame:
    """Return the segments of distinct conversations that are not a prefix of a longer one.

    Both sides of the anti-join are aggregated first, so a common opening turn is a single row.
    """
    agg_exprs = (
        "min(conv_id) AS conv_id",
        "count(*) AS n_copies",
        "min(turns_before + position) AS n_turns",
    )
    conversations = (
        prefixes.filter("whole").groupBy(*_HASH_HALVES).agg(*map(F.expr, agg_exprs))
    )
    proper_prefixes = prefixes.filter(~F.col("whole")).select(*_HASH_HALVES).distinct()
    maximal = conversations.join(proper_prefixes, list(_HASH_HALVES), "left_anti").drop(
        *_HASH_HALVES
    )
    segments = prefixes.groupBy(*_SEGMENT_KEYS, "turns_before").agg(
        F.expr("any(whole) AND turns_before = 0 AS is_alone")
    )
    return segments.join(maximal, "conv_id")


def _render_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return the rendered header and body of a turn."""
    header = F.concat(F.lit(template.opening), turn["role"], F.lit(template.separator))
    return header, F.concat(turn["text"], F.lit(template.closing))


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header, body = _render_turn(turn, template)
        start = acc["end"] + F.length(header)
        end = start + F.length(body)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("end"), F.array().cast(SPAN_LIST_TYPE).alias("spans")
    )
    return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])
