"""Formats conversations as training examples, one for each reply.

Every turn is written as ``[INST]role[/INST]text</s>``. A backslash behind the
first character of these marks escapes them inside roles and texts; one more is
added to any that are there already, so ``unescape`` restores every text. A
reply's example is the conversation from its start to that reply, and
only the reply's text is to be trained on. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, END = "[INST]", "[/INST]", "</s>"
_REST = r"(?=/?INST\]|/?s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<]\\*){_REST}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<]\\*)\\{_REST}", "$1")


def format_chats(turns: DataFrame, chat: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
                 reply_role: str = "assistant") -> DataFrame:
    """(chat, formatted, replies): each conversation as one text, and where its replies lie, as (start, chars) from 0.

    Turns follow ``order``, equal ones role and text; nulls come first. A null
    role or text counts as empty, and rows without a conversation form one of
    their own. Repeated rows are repeated turns. Other columns are not read.
    """
    head = F.concat(F.lit(ROLE), escape(F.coalesce(F.col(f"`{role}`").cast("string"), F.lit(""))), F.lit(TEXT))
    rows = turns.select(F.col(f"`{chat}`").alias("chat"), F.col(f"`{order}`").alias("order"), head.alias("head"),
                        escape(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))).alias("body"),
                        F.coalesce(F.col(f"`{role}`") == reply_role, F.lit(False)).alias("reply"))
    chars = F.char_length("head") + F.char_length("body") + len(END)
    before = F.sum(chars).over(Window.partitionBy("chat").orderBy("order", "head", "body").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - chars
    turn = F.struct(before.alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"), (before + F.char_length("head")).alias("start"),
                    F.char_length("body").cast("long").alias("chars"), "reply")
    whole = rows.select("chat", turn.alias("turn")).groupBy("chat").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select("chat", F.array_join("turns.turn", "").alias("formatted"), F.transform(
        F.filter("turns", lambda t: t["reply"]), lambda t: F.struct(t["start"], t["chars"])).alias("replies"))


def training_examples(chats: DataFrame) -> DataFrame:
    """One row for each reply: (chat, example, text, loss_start, loss_chars, whole).

    ``text`` holds all turns up to the reply, and the loss covers the
    ``loss_chars`` characters from ``loss_start`` (0 is the first), which are the reply's own.
    ``whole`` marks the example that holds the entire conversation. Where no
    reply comes last, a further example without any loss holds the turns to
    the end, so that none is lost. Takes what ``format_chats`` returns.
    """
    size = F.char_length("formatted").cast("long")
    reach = F.col("loss.start") + F.col("loss.chars") + len(END)
    last = F.element_at(F.concat(F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(-len(END)).cast("long").alias("chars"))), "replies"), -1)
    tail = F.when(last["start"] + last["chars"] + len(END) < size, F.array(F.struct((size - len(END)).alias("start"), F.lit(0).cast("long").alias("chars"))))
    every = F.concat("replies", F.coalesce(tail, F.slice("replies", 1, 0)))
    return chats.select("chat", "formatted", F.posexplode(every).alias("example", "loss")).select(
        "chat", "example", F.substring("formatted", F.lit(1), reach.cast("int")).alias("text"),
        F.col("loss.start").alias("loss_start"), F.col("loss.chars").alias("loss_chars"), (reach == size).alias("whole"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    turns = F.split(text, END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(ROLE) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescape(F.substring(t, F.locate(TEXT, t) + len(TEXT), F.lit(1 << 30))).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, trained characters and their digests.

    ``turns_sha256`` is over role, line feed, text, line feed of every turn,
    ``loss_sha256`` over all trained texts, and ``formatted_chars`` counts the
    whole formatted conversation.
    """
    examples = training_examples(format_chats(turns))
    reply = F.substring("text", (F.col("loss_start") + 1).cast("int"), F.col("loss_chars").cast("int"))
    found = examples.select("chat", F.struct("example", reply.alias("reply")).alias("trained"), F.when(F.col("whole"), F.col("text")).alias("text"))
    found = found.groupBy("chat").agg(F.sort_array(F.collect_list("trained"))["reply"].alias("replies"), F.collect_list("text")[0].alias("text"))
    said, trained = read_turns(F.col("text")), F.array_join(F.transform("replies", unescape), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("chat", said.alias("turns"), trained.alias("trained"), F.char_length("text").alias("chars")).select(
        F.col("chat").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), F.col("chars").cast("long").alias("formatted_chars"))
