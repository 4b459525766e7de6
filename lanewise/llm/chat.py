"""Convert chat logs into training text.

A service that logs every request stores a new snapshot of the conversation on each turn. Training
on all snapshots would duplicate the opening turns many times, so only maximal conversations (those
that are not a prefix of a longer one) are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    inline,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lanewise.llm.columns import bind_once, null_to_empty, prefix_sums, text_digest
from lanewise.llm.offsets import with_offsets
from lanewise.sources.scratch import broadcast_if_small, keeps_only_result, materialize

TURNS_PER_PART = 1024

# Tie-break order for turns with the same turn number. Unlisted roles sort first.
ROLE_ORDER = ("system", "user", "assistant", "tool")

# Composite key that identifies a turn and defines the sort order within a conversation.
TURN_KEY = ("conversation", "turn", "role_order", "digest")

# A conversation prefix is identified by two independent 64-bit hashes.
PREFIX_HASH_COLUMNS = ("prefix_a", "prefix_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: ``before_role``, the role, ``after_role``, the text, ``after_text``.

    Attributes:
        control_tokens: Tokens reserved for the template. In roles and texts they are escaped with a
            space after the first character, so a message cannot inject a turn.
        trained_roles: Roles whose turns the model is trained on.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    control_tokens: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render the conversations in ``chat_log (conv_id, turn, role, text)``.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among exact
    duplicates, the smallest ``conv_id`` is kept. Returns
    ``(conv_id, part, n_copies, n_turns, text, trained_spans)``, where ``n_copies`` counts the
    identical conversations. Spans cover the trained roles' texts and closing delimiters, as
    zero-based, end-exclusive code point offsets.

    Each conversation produces one row with ``part`` 0, unless it exceeds ``part_turns`` turns. It
    is then split into multiple parts whose texts concatenate to the full conversation.

    Duplicate rows count once. Turn numbers are used only for ordering: nulls sort first, and ties
    are broken by role, then by text hash. A null role becomes ``unknown``, a null text becomes
    empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turns = _with_turn_keys(chat_log)
    prefixes = _compute_prefix_hashes(turns, part_turns)
    maximal_parts = (
        prefixes.filter(col("position") % part_turns == 0)
        .select("conversation", "part")
        .join(_find_maximal_conversations(prefixes), "conversation")
    )

    # Most turns are in part 0, so looking up only the rest usually avoids shuffling text to join.
    overflow_turns = materialize(
        prefixes.filter(col("part") > 0).select(*TURN_KEY, "part")
    )
    turn_struct = struct(*TURN_KEY[1:], "role", "text")
    parts = (
        turns.join(broadcast_if_small(overflow_turns), list(TURN_KEY), "left")
        .groupBy("conversation", coalesce("part", lit(0)).alias("part"))
        .agg(sort_array(collect_set(turn_struct)).alias("turns"))
    )
    return parts.join(maximal_parts, ["conversation", "part"]).select(
        "conversation.conv_id",
        "part",
        "n_copies",
        size("turns").alias("n_turns"),
        inline(array(render_turns(col("turns"), template))),
    )


def render_turns(turns: Column, template: ChatTemplate) -> Column:
    """Render an array of ``(role, text)`` structs into a ``(text, trained_spans)`` struct."""

    def render_turn(turn: Column) -> Column:
        role, text = (
            _escape_control_tokens(turn[name], template) for name in ("role", "text")
        )
        header = concat(lit(template.before_role), role, lit(template.after_role))
        return struct(
            concat(header, text, lit(template.after_text)).alias("text"),
            length(header).alias("head_length"),
            turn["role"].isin(*template.trained_roles).alias("is_trained"),
        )

    def get_trained_span(rendered: Column, end: Column) -> Column:
        start = end - length(rendered["text"]) + rendered["head_length"]
        return when(
            rendered["is_trained"], struct(start.alias("start"), end.alias("end"))
        )

    def concat_turns(rendered: Column) -> Column:
        ends = prefix_sums(transform(rendered["text"], lambda text: length(text)))
        spans = F.filter(
            zip_with(rendered, ends, get_trained_span), lambda x: x.isNotNull()
        )
        return struct(
            array_join(rendered["text"], "").alias("text"), spans.alias("trained_spans")
        )

    return bind_once(transform(turns, render_turn), concat_turns)


def _escape_control_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in template.control_tokens:
        text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
    return text


def _with_turn_keys(chat_log: DataFrame) -> DataFrame:
    """Derive the turn keys. ``conv_id`` and ``turn`` are wrapped in structs for null-safe joins."""
    role = coalesce("role", lit("unknown"))
    return chat_log.select(
        struct("conv_id").alias("conversation"),
        struct("turn").alias("turn"),
        array_position(lit(list(ROLE_ORDER)), role).alias("role_order"),
        text_digest(concat(F.hex(role), lit(":"), null_to_empty("text"))).alias(
            "digest"
        ),
        role.alias("role"),
        null_to_empty("text").alias("text"),
    )


@keeps_only_result
def _compute_prefix_hashes(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return each turn's key, ``position``, ``part``, ``is_last`` and prefix hashes.

    A prefix hash is the cumulative XOR of the hashes of each turn and its position. It is computed
    per part, so the conversation-wide window sorts only one row per part.
    """
    ranked = with_offsets(turns.select(*TURN_KEY).distinct(), TURN_KEY, lit(1))
    rank_bounds = ranked.groupBy("conversation").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    position = col("rank") - col("first")
    hashed = ranked.join(
        broadcast_if_small(materialize(rank_bounds)), "conversation"
    ).select(
        *TURN_KEY,
        position.alias("position"),
        floor(position / part_turns).alias("part"),
        (col("rank") == col("last")).alias("is_last"),
        *(
            xxhash64(lit(name), position, "digest").alias(name)
            for name in PREFIX_HASH_COLUMNS
        ),
    )

    conversation_window = Window.partitionBy("conversation").orderBy("part")
    preceding_parts = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = struct(
        *(
            bit_xor(name).over(preceding_parts).alias(name)
            for name in PREFIX_HASH_COLUMNS
        )
    )
    part_carries = (
        hashed.groupBy("conversation", "part")
        .agg(*(bit_xor(name).alias(name) for name in PREFIX_HASH_COLUMNS))
        .select("conversation", "part", carry.alias("carried"))
    )
    part_window = Window.partitionBy("conversation", "part").orderBy("position")
    prefix_hashes = {
        name: bit_xor(name)
        .over(part_window)
        .bitwiseXOR(coalesce(f"carried.{name}", lit(0)))
        for name in PREFIX_HASH_COLUMNS
    }
    return (
        hashed.join(part_carries, ["conversation", "part"])
        .withColumns(prefix_hashes)
        .drop("carried")
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    Both sides of the anti-join are deduplicated by hash, so a common prefix does not cause skew.
    """
    proper_prefixes = (
        prefixes.filter(~col("is_last")).select(*PREFIX_HASH_COLUMNS).distinct()
    )
    return (
        prefixes.filter("is_last")
        .groupBy(*PREFIX_HASH_COLUMNS)
        .agg(F.min("conversation").alias("conversation"), count("*").alias("n_copies"))
        .join(proper_prefixes, list(PREFIX_HASH_COLUMNS), "left_anti")
        .drop(*PREFIX_HASH_COLUMNS)
    )
