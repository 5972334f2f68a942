"""Conversations as training text with a loss mask, and back, in Spark expressions only.

Adjacent turns of one role share a block; the texts within a block keep their own boundaries::

    <turn user>
    first text
    <next>
    second text of the same role
    </turn>

A backslash before each mark that occurs inside a text tells it from a real one. Real marks follow
a line end or start the conversation, so a text may also end in a backslash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = r"(<turn|</turn>|<next>)"
NEXT = "\n<next>\n"
CLOSE = "\n</turn>\n"
LEARNED_ROLE = "assistant"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), 0)


def _open(role: Column) -> Column:
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))


def format_chats(turns: DataFrame, *, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                 text: str = "text", learned: str = LEARNED_ROLE) -> DataFrame:
    """``conversation, formatted, mask`` for each conversation of a table with one row per turn.

    ``mask`` has one ``(skip, learn)`` per turn: so many characters without loss, then so many of the
    turn's text with loss, which only the role ``learned`` has. What follows the last turn has none.

    Turns are sorted by ``order``, with NULL first and equal ones by role and text, so repeated rows
    stay and reruns agree. NULL texts and roles are empty, rows without a conversation make up one of
    their own, and other columns are ignored. A conversation must fit in one value of a row.
    """
    empty = lambda column: F.coalesce(F.col(column), F.lit(""))
    turn = F.struct(F.col(order).alias("at"), empty(role).alias("role"), empty(text).alias("text"))
    collected = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    def pieces(sorted_turns: Column) -> Column:
        def piece(turn: Column, i: Column) -> Column:
            before = F.get(sorted_turns, i - 1)["role"]
            mark = (F.when(i == 0, _open(turn["role"])).when(before == turn["role"], F.lit(NEXT))
                    .otherwise(F.concat(F.lit(CLOSE), _open(turn["role"]))))
            return F.struct(mark.alias("mark"), F.regexp_replace(turn["text"], MARKS, r"\\$1").alias("text"),
                            (turn["role"] == learned).alias("learned"))
        return F.transform(sorted_turns, piece)

    def mask(piece: Column) -> Column:
        marked, length = F.length(piece["mark"]), F.length(piece["text"])
        return F.struct(F.when(piece["learned"], marked).otherwise(marked + length).alias("skip"),
                        F.when(piece["learned"], length).otherwise(0).alias("learn"))

    def conversation_text(made: Column) -> Column:
        text = F.array_join(F.transform(made, lambda p: F.concat(p["mark"], p["text"])), "")
        return F.struct(F.concat(text, F.lit(CLOSE)).alias("formatted"), F.transform(made, mask).alias("mask"))

    whole = collected.select(conversation, _once(_once(F.col("_turns"), pieces), conversation_text).alias("_whole"))
    return whole.select(conversation, "_whole.formatted", "_whole.mask")


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    unescaped = lambda text: F.regexp_replace(text, r"\\" + MARKS, "$1")

    def block_turns(block: Column) -> Column:
        head = F.substring_index(block, ">\n", 1)
        role = F.url_decode(F.substr(head, F.lit(len("<turn ") + 1)))
        texts = F.split(F.substr(block, F.length(head) + 3), NEXT)
        return _once(role, lambda r: F.transform(texts, lambda t: F.struct(r.alias("role"), unescaped(t).alias("text"))))

    blocks = F.filter(F.split(formatted, CLOSE), lambda block: block != "")
    return F.flatten(F.transform(blocks, block_turns))


def learned_text(turns: Column, mask: Column) -> Column:
    """The texts under the loss mask, joined, from the turns that ``read_chat`` gives."""
    under = F.filter(F.arrays_zip(turns.alias("turn"), mask.alias("mask")), lambda t: t["mask"]["learn"] > 0)
    return F.array_join(F.transform(under, lambda t: t["turn"]["text"]), "")
