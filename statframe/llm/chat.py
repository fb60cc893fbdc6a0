"""Chat formatting: conversations become text segments with loss flags.

A declarative template says how a turn is marked and which roles are learned.
Control strings inside texts are escaped: ``<|`` becomes ``<\\|`` and every
further backslash before the bar gets one more, so unescaping is exact.  All
of it runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which role may follow which.

    ``follows`` is the transition table of a finite-state machine whose state
    is the role spoken last (``""`` before the first turn); ``final`` are the
    states in which a conversation may end.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    newline: str = "<|newline|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)


CHAT = ChatTemplate()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format every turn (``conv_id``, ``turn``, ``role``, ``text``) on its own row.

    Returns ``conv_id``, ``position`` (from 0, by turn; ties by role and text),
    ``segments`` (text and whether it is learned) and ``in_order``, whether the
    role may follow the one before.  Null roles and texts read as empty; a null
    ``conv_id`` is a conversation of its own.  Other columns are not read.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    allowed = F.array(*[F.array(F.lit(a), F.lit(b)) for a, after in template.follows.items() for b in after])
    step = F.array(F.coalesce(F.lag("role").over(by_turn), F.lit("")), F.col("role"))
    header = F.concat(F.lit(template.start), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(template.newline)), F.lit("\n"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    return clean.select(
        "conv_id",
        (F.row_number().over(by_turn) - 1).alias("position"),
        F.array(segment(header, F.lit(False)),
                segment(escape(F.col("text")), F.col("role").isin(*template.learned)),
                segment(F.lit(template.end), F.lit(False))).alias("segments"),
        F.array_contains(allowed, step).alias("in_order"),
        F.col("role").isin(*template.final).alias("may_end"),
    )


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``segments`` in order and ``valid``.

    ``valid`` says whether the roles follow the template's state machine to a
    final state.  Invalid conversations are formatted all the same.
    """
    return (
        format_turns(turns, template).groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("position", "segments"))).alias("turns"),
             F.min("in_order").alias("in_order"), F.max_by("may_end", "position").alias("ended"))
        .select("conv_id", F.flatten(F.col("turns.segments")).alias("segments"),
                (F.col("in_order") & F.col("ended")).alias("valid"))
    )


def read_turns(formatted: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Parse formatted conversations back.

    Returns ``conv_id``, ``formatted`` (the whole text), ``turns`` (role and
    text as they were), ``learned`` (the learned texts, joined) and ``valid``.
    """
    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(template.start) + 1), F.length(piece))
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(unescape(F.replace(role, F.lit(template.newline), F.lit("\n"))).alias("role"),
                        unescape(text).alias("text"))

    ending = "".join(f"\\{c}" if not c.isalnum() and c not in "_\n" else c for c in template.end)
    pieces = F.split("formatted", ending)
    return (
        formatted.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "valid")
        .select(
            "conv_id", "formatted",
            F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn).alias("turns"),
            F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "").alias("learned"),
            "valid")
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Counts and digests of what reading formatted conversations back gives."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_turns(formatted, template).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid")
