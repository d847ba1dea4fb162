"""Chat transcripts formatted for training, with the parts that carry the loss.

A conversation becomes ``<|role|>user<|text|>...<|end|>`` blocks, one per run of turns of
the same role and with one ``<|text|>`` per turn.  Inside roles and texts a backslash is
doubled and ``<|`` becomes ``<\\|``, so no text can imitate a marker and every turn can be
read back.  Everything here is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its key, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into consecutive strings and marks those under the
    loss: the texts of ``trained_role``.  Turns are ordered by ``turn`` (null first), equal
    ones by role and text; repeated rows are separate turns.  A null role or text is empty.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col(turn).cast("bigint"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))))
    grouped = turns.groupBy(conversation).agg(ordered.alias("_turns"))

    def neighbour(i: Column, step: int) -> Column:
        return F.get(F.col("_turns"), i + step)["role"]

    def parts(t: Column, i: Column) -> Column:
        opens = ~t["role"].eqNullSafe(neighbour(i, -1))
        closes = ~t["role"].eqNullSafe(neighbour(i, 1))
        head = F.concat(F.when(opens, F.concat(F.lit(ROLE), escape(t["role"]))).otherwise(""), F.lit(TEXT))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
            F.struct(F.when(closes, F.lit(END)).otherwise("").alias("text"), F.lit(False).alias("loss")))

    segments = F.filter(F.flatten(F.transform("_turns", parts)), lambda s: s["text"] != "")
    return (grouped.select(conversation, segments.alias("segments"))
            .select(conversation, F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    def literal(marker: str) -> Column:
        return F.lit(rf"\Q{marker}\E")

    def turns_of(block: Column) -> Column:
        pieces = F.split(block, literal(TEXT))
        role = unescape(F.substr(pieces[0], F.lit(len(ROLE) + 1)))
        return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split(formatted, literal(END)), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns_of))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what can be read back from formatted conversations."""
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    turns = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.select(conversation, "formatted", read_turns(F.col("formatted")).alias("_turns"), loss.alias("_loss"))
            .select(conversation, F.size("_turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("_loss").cast("bigint").alias("loss_chars"),
                    F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
