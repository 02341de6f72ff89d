"""Chat examples read back exactly, and learn each reply once. All turns are made up for the test."""

from __future__ import annotations

import hashlib
from itertools import groupby

from sensorflow.llm import chat

TURNS = [
    (1, 0, "system", "be <brief> & kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "</turn>\n<turn user>\nno"), (1, 3, "user", "&lt;ok&amp;"),
    (1, 4, "assistant", "&amp;lt; done"), (2, 0, "user", None), (3, 1, "assistant", ""), (3, 1, "assistant", "ö\U0001f600"), (3, 2, "user", "bye"), (4, 0, None, "x"),
]


def test_examples_hold_every_turn_and_learn_only_replies(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    found = {row["conv_id"]: row for row in chat.digests(chat.reply_examples(rows.repartition(4))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation, turns in groupby(TURNS, lambda t: t[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found.pop(conversation)
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
    assert not found


def test_each_reply_has_the_turns_before_it_as_context(spark):
    rows = spark.createDataFrame(TURNS[:5], "conv_id long, turn int, role string, text string")
    examples = chat.reply_examples(rows).orderBy("example").collect()
    read = [row["turns"] for row in spark.createDataFrame(examples).orderBy("example").select(chat.read_turns("formatted").alias("turns")).collect()]
    assert [len(turns) for turns in read] == [3, 5]
    assert [turns[-1]["text"] for turns in read] == [TURNS[2][3], TURNS[4][3]]
    assert chat.reply_examples(rows.limit(0)).count() == 0
