"""Turning chat logs into training texts, with built-in functions only.

Services often log the whole conversation again after every reply, each time under a new id. Such
snapshots are collapsed first: a conversation goes if a longer one begins with all its turns.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.prefix_sums import add_prefix_sums
from millrace.sources.workspace import materialize

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 4_096

# Turns are counted in stretches of this many turn numbers, each by its own task.
_TURN_BUCKET_WIDTH = 4_096

_PART_KEY = ["conversation", "part"]
_TURN_KEY = ["conversation", "place", "digest"]
_PREFIX_KEY = ["n_turns", "low", "high"]


class ChatTemplate(NamedTuple):
    """A turn reads ``opening + role + separator + text + closing``. The default is ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _prepare_turns(log: DataFrame) -> DataFrame:
    """The key has the very type that it gets when stored, or a join would shuffle texts again."""
    key_type = f"struct<nameless boolean, conv_id {log.schema['conv_id'].dataType.simpleString()}>"
    return log.selectExpr(
        f"CAST(struct(conv_id IS NULL, conv_id) AS {key_type}) AS conversation",
        "turn",
        f"coalesce(string(role), '{UNKNOWN_ROLE}') AS role",
        "coalesce(string(text), '') AS text",
    )


def _turn_digest(role: Column, text: Column) -> Column:
    """Sixteen bytes that stand for a turn."""
    spelled = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.substring(F.sha2(spelled, 256), 1, 32)).alias("digest")


def _with_turn_key(turns: DataFrame) -> DataFrame:
    """Add the columns of `_TURN`. Inside a struct, a null number equals itself in a join."""
    return turns.select(
        "*", F.struct("turn").alias("place"), _turn_digest(F.col("role"), F.col("text"))
    )


def _index_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Store the digest of each distinct turn, with the number of turns before it and its part."""
    stretch = F.expr(f"greatest(turn, 0) DIV {_TURN_BUCKET_WIDTH} AS stretch")
    steps = (
        _with_turn_key(turns)
        .select(*_TURN_KEY, stretch)
        .repartition("conversation", "stretch")
    )
    one = {"n_turns": F.lit(1)}
    counted = add_prefix_sums(
        steps.distinct(), "conversation", "stretch", _TURN_KEY[1:], one
    )
    return materialize(
        counted.selectExpr(*_TURN_KEY, "n_turns", f"n_turns DIV {turns_per_part} part")
    )


def _with_part(turns: DataFrame, placed: DataFrame) -> DataFrame:
    """Add each turn's part. That costs a shuffle of the texts, so it is left out if all are 0."""
    later = placed.filter("part > 0").select(*_TURN_KEY, "part")
    if later.isEmpty():
        return turns
    distinct = _with_turn_key(turns).dropDuplicates(_TURN_KEY)
    return distinct.join(later.hint("merge"), _TURN_KEY, "left").fillna(0, "part")


def _find_maximal_conversations(placed: DataFrame) -> DataFrame:
    """The conversations that no other one continues, of equal ones the first.

    The rolling hash of a prefix is the sum of its turns' hashes, each of which covers the turn's
    place. It has two lanes of 64 bits and, being a sum, can be computed in pieces.
    """
    lanes = {
        "low": F.expr("CAST(xxhash64(n_turns, substr(digest, 1, 8)) AS decimal(20))"),
        "high": F.expr("CAST(xxhash64(n_turns, substr(digest, 9, 8)) AS decimal(20))"),
    }
    # Both sides of the anti-join are aggregated, so a common first turn is a single row.
    continued = (
        add_prefix_sums(placed, *_PART_KEY, ["n_turns"], lanes)
        .select(_PREFIX_KEY)
        .distinct()
    )
    sums = [F.sum(lane).alias(name) for name, lane in lanes.items()]
    whole = placed.groupBy("conversation").agg(F.count("*").alias("n_turns"), *sums)
    distinct = whole.groupBy(_PREFIX_KEY).agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("copies")
    )
    return distinct.join(continued.hint("merge"), _PREFIX_KEY, "left_anti")


def _sort_turns(turns: Column) -> Column:
    """Sort gathered turns. Digests do not compress, so they are made again and not shuffled."""

    def keyed(turn: Column) -> Column:
        digest = _turn_digest(turn["role"], turn["text"])
        return F.struct(turn["turn"].alias("turn"), digest, turn.alias("said"))

    return F.sort_array(F.transform(turns, keyed))["said"]


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    opening, separator, closing = map(F.lit, template[:3])

    def written(turn: Column) -> Column:
        return F.concat(opening, turn["role"], separator, turn["text"], closing)

    def add_span(state: Column, turn: Column) -> Column:
        end = state["end"] + F.length(written(turn))
        length = F.length(turn["text"]) + len(template.closing)
        span = F.struct((end - length).alias("start"), length.alias("length"))
        trained = turn["role"] == template.trained_role
        spans = F.when(trained, F.array_append(state["spans"], span)).otherwise(
            state["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    none = F.expr(
        "(0 AS end, CAST(array() AS array<struct<start int, length int>>) AS spans)"
    )
    return [
        F.array_join(F.transform(turns, written), "").alias("text"),
        F.aggregate(turns, none, add_span)["spans"].alias("trained_spans"),
    ]


def render_conversations(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations of a log of ``conv_id``, ``turn``, ``role`` and ``text``.

    Conversations are compared by their roles and texts in the order of ``turn``, whatever its
    numbers. Of equal ones the smallest id stays. Returns ``conv_id``, ``part``, the conversation's
    ``n_turns``, its number of equal ``copies``, the ``text``, and the ``trained_spans`` on which to
    compute a loss, in code points from 0. A conversation is one row, part 0, unless it has more
    than `turns_per_part` turns; then it continues in further rows, so that none has to fit one.

    Repeated rows are one turn. Different rows with one turn number all stay, ordered by a hash. A
    null turn comes first, a null role is "unknown" and a null text is empty. Rows with a null id
    form one conversation, whose id counts as the largest. Texts are never cut or escaped. Other
    columns are ignored, and no rows give no rows.
    """
    turns = _prepare_turns(log)
    placed = _index_turns(turns, turns_per_part)
    # Storing the verdicts frees the shuffles of hashes before the texts are shuffled.
    own_parts = placed.select(_PART_KEY).distinct()
    kept = materialize(
        own_parts.join(
            _find_maximal_conversations(placed).hint("merge"), "conversation"
        )
    )
    ordered = _sort_turns(F.collect_set(F.struct("turn", "role", "text")))
    divided = _with_part(turns, placed)
    key = [name for name in _PART_KEY if name in divided.columns]
    parts = (
        divided.groupBy(key).agg(ordered.alias("turns")).join(kept.hint("merge"), key)
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        "n_turns",
        "copies",
        *_render_turns(F.col("turns"), template),
    )
