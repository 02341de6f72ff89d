"""Chat conversations as training texts with a loss mask.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its reply is learned. Turns are marked ``<turn role>``, a
newline, the text and ``</turn>``. In roles and texts ``&``, ``<`` and ``>`` are
written as ``&amp;``, ``&lt;`` and ``&gt;``, so a text can never open or close a turn and
:func:`read_turns` gets the turns back exactly.

Turns after the last reply, or of a conversation without any reply, form a last
example with an empty mask, so the output holds every turn.

Odd inputs: NULL roles and texts count as empty. Rows with the same turn number
are turns of their own, ordered by role and text. Turns without a number come
last. NULL conversation ids form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_PATTERN = r"<turn ([^<>]*)>\n([^<]*)</turn>\n"
REPLY_ROLE = "assistant"
# The ampersand is escaped first and restored last.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    roles = F.regexp_extract_all(formatted, F.lit(TURN_PATTERN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN_PATTERN), F.lit(2))
    return F.zip_with(roles, texts, lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def reply_examples(conversations: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per example: ``conversation``, ``example`` from 0, ``formatted``,
    and the learned characters as ``loss_start`` (from 0) and ``loss_length``."""
    role, text = F.coalesce(conversations[role], F.lit("")), F.coalesce(conversations[text], F.lit(""))
    opening, body = F.concat(F.lit("<turn "), escape(role), F.lit(">\n")), escape(text)
    row = F.struct(
        conversations[turn].isNull().alias("unnumbered"), conversations[turn].alias("turn"), role.alias("role"), text.alias("text"),
        opening.alias("opening"), body.alias("body"),
    )
    turns = conversations.groupBy(conversations[conversation].alias("conversation")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda n: (F.element_at("turns", n)["role"] == REPLY_ROLE) | (n == F.size("turns")),
    )
    examples = turns.select("conversation", "turns", F.posexplode(ends).alias("example", "n"))
    last = F.element_at("turns", F.col("n"))
    written = lambda turns: F.array_join(F.transform(turns, lambda t: F.concat(t["opening"], t["body"], F.lit("</turn>\n"))), "")
    examples = examples.select(
        "conversation", "example", last.alias("last"), written(F.slice("turns", 1, F.col("n") - 1)).alias("context")
    )
    return examples.select(
        "conversation",
        "example",
        F.concat("context", "last.opening", "last.body", F.lit("</turn>\n")).alias("formatted"),
        (F.length("context") + F.length("last.opening")).alias("loss_start"),
        F.when(F.col("last.role") == REPLY_ROLE, F.length("last.body")).otherwise(0).alias("loss_length"),
    )


def digests(examples: DataFrame) -> DataFrame:
    """Each conversation as read back from its examples, for checking a formatted corpus.

    Hashes cover the turns of the longest example, and the learned texts of all
    examples in order.
    """
    learned = unescape(F.expr("substring(formatted, loss_start + 1, loss_length)"))
    read = examples.groupBy("conversation").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.array_sort(F.collect_list(F.struct("example", learned.alias("learned")))).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    read = read.withColumns({"turns": read_turns(F.col("longest")), "learned": F.array_join("replies.learned", "")})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
