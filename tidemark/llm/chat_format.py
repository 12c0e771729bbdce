"""Chat training texts from tables of turns, with Spark expressions only.

The turns of a conversation are collected as structs and sorted. Neighbours of one
role become a block under a single header, and each turn keeps its own end mark:

    ### user: first question</turn>
    one more thing</turn>
    ### assistant: the answer</turn>

Where a text or role holds a control string, a backslash is put inside it, and
backslashes are doubled, so marks are never mistaken and every turn can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, NAME_END, TURN_END = "### ", ": ", "</turn>\n"


def escaped(text: Column, marks: tuple[str, ...] = (HEADER, TURN_END[:-1])) -> Column:
    """``text`` with backslashes doubled and one put after the first character of each of ``marks``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in marks:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learned: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id and ``segments``, an array of (text, loss).

    The joined texts of the segments are the formatted conversation (see
    ``formatted``). ``loss`` marks what a model is trained to write: the texts of
    the role ``learned``, without headers and end marks. Turns are sorted by
    ``turn`` (nulls last), then role, then text; repeated rows are kept. Null roles
    and texts count as empty, and rows without a conversation id form one
    conversation. Other columns are ignored. A conversation has to fit into a row.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).isNull().alias("unplaced"),
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("turn"),
    )
    sorted_turns = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    # Where each block begins, and the size of the array as the end of the last one.
    begins = F.filter(
        F.sequence(F.lit(0), F.size("turns")),
        lambda i: (i == 0) | (i == F.size("turns")) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    blocks = F.transform(
        F.slice("begins", F.lit(1), F.size("begins") - 1),
        lambda begin, i: F.struct(
            F.get("turns", begin)["role"].alias("role"),
            F.slice("turns", begin + 1, F.get("begins", i + 1) - begin)["text"].alias("texts"),
        ),
    )
    segment = lambda text, loss=F.lit(False): F.struct(text.alias("text"), loss.alias("loss"))
    header = lambda role: F.concat(F.lit(HEADER), escaped(role, (HEADER, TURN_END[:-1], NAME_END)), F.lit(NAME_END))
    body = lambda block: F.transform(
        block["texts"], lambda text: F.array(segment(escaped(text), block["role"] == learned), segment(F.lit(TURN_END)))
    )
    segments = F.flatten(
        F.transform("blocks", lambda block: F.concat(F.array(segment(header(block["role"]))), F.flatten(body(block))))
    )
    return (
        sorted_turns.withColumn("begins", begins)
        .withColumn("blocks", blocks)
        .select(F.col("conversation").alias(conversation), segments.alias("segments"))
    )


def formatted(segments: str = "segments") -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.col(segments)["text"], "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return unescaped(F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], ""))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.transform(
        F.filter(F.split(text, f"(?={HEADER})"), lambda block: block != ""),
        lambda block: F.struct(
            unescaped(F.substr(F.substring_index(block, NAME_END, 1), F.lit(len(HEADER) + 1))).alias("role"),
            F.split(F.substr(block, F.locate(NAME_END, block) + len(NAME_END)), TURN_END).alias("texts"),
        ),
    )
    return F.flatten(
        F.transform(
            blocks,
            lambda block: F.transform(
                F.slice(block["texts"], F.lit(1), F.size(block["texts"]) - 1),  # nothing follows the last end mark
                lambda text: F.struct(block["role"].alias("role"), unescaped(text).alias("text")),
            ),
        )
    )
