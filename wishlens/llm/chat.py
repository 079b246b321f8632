"""Turn logged chat turns into training text, with built-in functions only.

Chat services log a conversation again after every exchange, so a log is full of snapshots that are the beginning of
a longer one. A rolling hash over the turns names every such beginning, and an anti-join keeps the conversations
whose full hash is nobody's beginning. Only hashes take part in that; the text is shuffled once, to be rendered.

A very long conversation is ranked in ranges and cut into parts of a fixed number of messages, so no task holds the
whole of it, however its turns are numbered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wishlens.llm.corpus import text_or_empty
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.ranking import ascending, first_per_group, rank_by
from wishlens.scaling.scratch import materialize, release

TURNS_PER_PART = 1024

_MAX_TURN = 2**63 - 1
_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = ["conv_id", "turn", "digest"]
_HASH_COLUMNS = ["high", "low"]
_PREFIX_KEY = ["n_turns", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """How a message is written out. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    unknown_role: str = "unknown"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations of (conv_id, turn, role, text) rows.

    Returns (conv_id, part, n_turns, n_copies, text, trained_spans), with one row for each ``turns_per_part``
    messages: the texts in order of ``part``, from 0, are the whole conversation. ``n_turns`` counts all its
    messages, and ``n_copies`` the identical conversations, of which the least id stays. ``trained_spans`` are the
    (start, stop) code points of the trained role's texts with their closing marks, from 0 with the stop excluded.

    Turn numbers only give the order, and a null one comes last. Repeated rows count once. Different messages with
    one number all stay, in order of their digests. A null text is empty, a null role is the template's unknown
    one, and rows without a ``conv_id`` belong to no conversation. No text is cut, other columns are ignored, and
    no rows give no rows.
    """
    messages = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce("turn", F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        text_or_empty(),
    )
    digests, texts = _split_into_parts(
        messages.withColumn("digest", _message_digest(F.col("role"), F.col("text"))),
        turns_per_part,
    )
    hashes = materialize(_hashes_within_parts(digests, turns_per_part))
    kept = materialize(_select_maximal_parts(hashes))
    release(hashes)
    gathered = F.expr("collect_set(struct(turn, role, text))")
    in_order = F.sort_array(F.transform(gathered, _with_digest)).alias("messages")
    return _render_parts(
        texts.join(kept, _PART_KEY).groupBy(*kept.columns).agg(in_order), template
    )


def _message_digest(role: Column, text: Column) -> Column:
    """128 bits of a message's SHA-256. They cost less to compute again than to shuffle beside the text."""
    return F.substring(
        F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)), 1, 16
    ).alias("digest")


def _with_digest(message: Column) -> Column:
    turn, role, text = (message[name].alias(name) for name in ("turn", "role", "text"))
    return F.struct(turn, _message_digest(message.role, message.text), role, text)


def _split_into_parts(
    messages: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """The messages with their ``part``, once as digests alone and once with their texts. No part has more rows."""
    long_ids = materialize(
        messages.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .drop("count")
    )
    short = messages.withColumn("part", F.lit(0).cast("bigint"))
    if long_ids.isEmpty():
        return short.drop("role", "text"), short

    short = join_dimension(short, long_ids, "conv_id", "left_anti")
    long = join_dimension(messages, long_ids, "conv_id", "left_semi")
    ranked = rank_by(
        long.select(_MESSAGE_KEY).distinct(),
        ascending("turn", "digest"),
        "place",
        ["conv_id"],
        "bigint",
    )
    parts = materialize(
        ranked.selectExpr(*_MESSAGE_KEY, f"(place - 1) DIV {turns_per_part} AS part")
    )
    texts = first_per_group(long, _MESSAGE_KEY, ascending("role")).join(
        parts, _MESSAGE_KEY
    )
    return short.drop("role", "text").unionByName(parts), short.unionByName(texts)


def _hashes_within_parts(digests: DataFrame, turns_per_part: int) -> DataFrame:
    """For each message, the ``n_turns`` up to it and the rolling hash of those that lie in its part."""
    in_order = Window.partitionBy(*_PART_KEY).orderBy("turn", "digest")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halves = (
        F.bit_xor(F.xxhash64("n_turns", F.substring("digest", start, 8)))
        .over(so_far)
        .alias(half)
        for half, start in zip(_HASH_COLUMNS, (1, 9))
    )
    return (
        digests.repartition(*_PART_KEY)
        .distinct()
        .withColumn(
            "n_turns", F.col("part") * turns_per_part + F.row_number().over(in_order)
        )
        .select(
            *_PART_KEY,
            "n_turns",
            *halves,
            F.lead("turn").over(in_order).isNull().alias("ends_part"),
        )
    )


def _select_maximal_parts(hashes: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, n_copies). Both sides of the anti-join hold each hash once, however common it is."""
    prefixes = _chain_part_hashes(hashes)
    maximal = (
        prefixes.filter("is_whole")
        .groupBy(_PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(
            prefixes.filter("NOT is_whole").select(_PREFIX_KEY).distinct(),
            _PREFIX_KEY,
            "left_anti",
        )
    )
    return (
        hashes.filter("ends_part")
        .select(_PART_KEY)
        .join(maximal.drop(*_HASH_COLUMNS), "conv_id")
    )


def _chain_part_hashes(hashes: DataFrame) -> DataFrame:
    """Roll the hashes on from part to part, and mark in ``is_whole`` the one that covers a whole conversation."""
    in_order = Window.partitionBy("conv_id").orderBy("part")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    carried = F.struct(
        *(F.bit_xor(half).over(earlier).alias(half) for half in _HASH_COLUMNS)
    ).alias("carried")
    borders = hashes.filter("ends_part").select(
        *_PART_KEY, carried, F.lead("part").over(in_order).alias("next_part")
    )
    return (
        hashes.join(
            materialize(borders.filter("part > 0 OR next_part IS NOT NULL")),
            _PART_KEY,
            "left",
        )
        .withColumns(
            {
                half: F.expr(f"{half} ^ zeroifnull(carried.{half})")
                for half in _HASH_COLUMNS
            }
        )
        .withColumn("is_whole", F.expr("ends_part AND next_part IS NULL"))
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def head(message: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), message.role, F.lit(template.after_role)
        )

    def body(message: Column) -> Column:
        return F.concat(message.text, F.lit(template.after_text))

    def advance(so_far: Column, message: Column) -> Column:
        start = so_far.chars + F.length(head(message))
        stop = start + F.length(body(message))
        with_span = F.array_append(
            so_far.spans, F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(message.role == template.trained_role, with_span).otherwise(
            so_far.spans
        )
        return F.struct(stop.alias("chars"), spans.alias("spans"))

    nothing = F.expr(
        "struct(0 AS chars, CAST(array() AS array<struct<start: int, stop: int>>) AS spans)"
    )
    text = F.array_join(
        F.transform("messages", lambda message: F.concat(head(message), body(message))),
        "",
    )
    spans = F.aggregate("messages", nothing, advance).spans
    return parts.select(
        *_PART_KEY,
        "n_turns",
        "n_copies",
        text.alias("text"),
        spans.alias("trained_spans"),
    )
