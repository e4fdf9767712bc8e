"""Formatting conversations as training text by a declarative template.

The template names the control strings, which role may follow which, and whose words the
model should learn to write.  Formatting gives each conversation as a list of segments
with a loss flag each; their texts, joined, are the training text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``<|im_start|>role``, the text on the next line, then ``<|im_end|>``.

    ``next_roles`` is the state machine of turn order: the state is the last role, and the
    empty role stands for the start.  A conversation may end after a role in ``last_roles``.
    Control strings begin with ``<|``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    next_roles: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(control.startswith("<|") for control in (self.start, self.end)):
            raise ValueError("control strings must begin with <|")


# Stands for a line break inside a role, which would otherwise end the role.
_BREAK = "<|nl|>"
_WRONG_ORDER = "<|wrong order|>"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, segments, valid_order)`` for each conversation.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn``; null and repeated turn numbers come in order of role and text, nulls first.
    Null roles and texts count as empty.  Conversations whose roles break the order are
    formatted too, with ``valid_order`` false.  ``segments`` is an array of ``(text, loss)``;
    a conversation is one training example and so one row.
    """
    steps = [(f"{state}\n{role}", role) for state, roles in template.next_roles.items() for role in roles]
    follow = F.create_map(*[F.lit(x) for step in steps for x in step])
    role_text = lambda turn: F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_BREAK))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn_segments = lambda turn: F.array(
        segment(F.concat(F.lit(template.start), role_text(turn), F.lit("\n")), F.lit(False)),
        segment(escape(turn["text"]), turn["role"].isin(*template.loss_roles)),
        segment(F.lit(template.end + "\n"), F.lit(False)))
    last = F.aggregate("turns", F.lit(""), lambda state, turn: F.coalesce(
        F.try_element_at(follow, F.concat(state, F.lit("\n"), turn["role"])), F.lit(_WRONG_ORDER)))
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", turn_segments)).alias("segments"),
                last.isin(*template.last_roles).alias("valid_order"))
    )


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse formatted conversations again: ``(conv_id, text, turns, loss_text, valid_order)``.

    ``text`` is the training text, ``turns`` an array of ``(role, text)`` parsed from it, and
    ``loss_text`` what the model learns to write, both with their escapes undone.
    """
    closing = len(template.end) + 1
    line_break = lambda part: F.locate("\n", part)
    # F.locate takes a literal; positions count from 1.
    role = lambda part: unescape(F.replace(F.substring_index(part, "\n", 1), F.lit(_BREAK), F.lit("\n")))
    body = lambda part: unescape(F.substring(
        part, line_break(part) + 1, F.length(part) - line_break(part) - closing))
    return (
        formatted.withColumn("text", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .select("conv_id", "text",
                F.transform(F.filter(F.split("text", _literal(template.start), -1), lambda _, i: i > 0),
                            lambda part: F.struct(role(part).alias("role"), body(part).alias("text"))).alias("turns"),
                F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
                .alias("loss_text"), "valid_order")
    )


def _literal(text: str) -> str:
    """A regular expression that matches ``text``."""
    return "".join("\\" + c if not c.isalnum() and c.isascii() and c != "_" else c for c in text)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back, and describe what came back.

    Digests make it cheap to see that nothing was lost on the way: ``turns_sha256`` covers
    role and text of all turns, each followed by a line break, and ``loss_sha256`` all text
    that the model learns to write.
    """
    every_turn = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(turns, template), template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every_turn, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"), "valid_order")
