"""Chat formatting: conversations become marked-up training text with loss flags.

A declarative template names the marks around a turn, the roles whose text
counts towards the loss, and the turn order as a finite-state machine: the
state is the last role seen.  Every conversation yields an array of segments
``(text, loss)``; their texts joined are the training string, and the loss
flags say which of them the model learns to produce.

Marks that occur inside a message are escaped by one more backslash between
``<`` and ``|``, so formatting can always be undone.

Defined results for odd input: null role and text read as empty; rows without
a turn number come last; rows that share a turn number follow by role, then
text; a conversation that breaks the turn order is formatted all the same and
flagged by ``valid``; an empty table gives an empty result.  One conversation
is one training example, so its rows meet in one task; its size is that of
the example itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.columns import sha256_hex

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, loss roles and permitted turn order of a chat format.

    ``follows`` maps each state (the last role, ``START`` before the first
    turn) to the roles that may come next; ``ends`` are the roles that a
    complete conversation may end with.
    """

    turn_open: str = "<|im_start|>"
    turn_close: str = "<|im_end|>\n"
    line_break_in_role: str = "<|br|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    ends: tuple[str, ...] = ("assistant",)


CHAT_TEMPLATE = ChatTemplate()


def escape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def follows_turn_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine over an array of roles."""
    moves = F.array(*[F.lit(f"{state}>{role}") for state, nexts in template.follows.items() for role in nexts])
    broken = F.lit(None).cast("string")
    last = F.aggregate(roles, F.lit(START), lambda state, role: F.when(
        F.array_contains(moves, F.concat(state, F.lit(">"), role)), role).otherwise(broken))
    return F.coalesce(last.isin(*template.ends), F.lit(False))


def format_conversations(rows: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """``(conv_id, segments, valid)`` per conversation of ``(conv_id, turn, role, text)`` rows."""
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def mark_up(t: Column) -> Column:
        role = F.replace(escape_marks(t["role"]), F.lit("\n"), F.lit(template.line_break_in_role))
        return F.array(
            segment(F.concat(F.lit(template.turn_open), role, F.lit("\n")), F.lit(False)),
            segment(escape_marks(t["text"]), t["role"].isin(*template.loss_roles)),
            segment(F.lit(template.turn_close), F.lit(False)))

    return turns.select(
        "conv_id", F.flatten(F.transform("turns", mark_up)).alias("segments"),
        follows_turn_order(F.col("turns.role"), template).alias("valid"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The messages under the loss mask, as they were written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape_marks(s["text"])), "")


def parse_formatted(text: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """Read the turns ``(role, text)`` back from a formatted string."""
    pieces = F.split(text, r"\Q" + template.turn_close + r"\E")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def read(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.replace(F.substr(head, F.lit(len(template.turn_open) + 1)), F.lit(template.line_break_in_role), F.lit("\n"))
        return F.struct(unescape_marks(role).alias("role"),
                        unescape_marks(F.substr(piece, F.char_length(head) + 2)).alias("text"))

    return F.transform(pieces, read)


def conversation_digests(rows: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Format every conversation and digest what can be read back from the formatted text."""
    out = format_conversations(rows, template).select(
        "conv_id", "valid", formatted_text(F.col("segments")).alias("formatted"),
        loss_text(F.col("segments")).alias("learned"))
    read = out.withColumn("turns", parse_formatted(F.col("formatted"), template))
    as_lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), sha256_hex(as_lines).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), sha256_hex(F.col("learned")).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "valid")
