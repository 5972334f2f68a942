"""Chat formatting: exact round trips of odd conversations made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from keyline.llm import chat, queries

SCHEMA = "conv_id long, turn int, role string, text string, formatted string"


def _expected(turns):
    """Turns in order, with null and equal values sorted as the formatter states."""
    key = lambda t: (t[0] is not None, t[0] or 0, (t[1] or "").encode(), (t[2] or "").encode())
    return [(role or "", text or "") for _, role, text in sorted(turns, key=key)]


def test_round_trip_mask_and_digests(spark):
    draw = random.Random(3)
    parts = ["\\", "<turn", "</turn>", "<next>", "\n", ">", " user>", "é\U0001f600", "", "ok", "$1"]
    roles = ["user", "assistant", "assistant", "system", "a b>\n%+", None]
    conversations = {c: [(t if draw.random() < 0.9 else None, draw.choice(roles),
                          None if draw.random() < 0.1 else "".join(draw.choices(parts, k=draw.randint(0, 7))))
                         for t in range(draw.randint(1, 9))] for c in [None, *range(120)]}
    conversations[0] = [(1, "assistant", "same")] * 3 + [(0, "user", "long " * 50_000)]
    rows = [(c, *turn, "clashes") for c, turns in conversations.items() for turn in turns]
    made = chat.format_chats(spark.createDataFrame(rows, SCHEMA).repartition(5))
    digests = {r.conv_id: r for r in queries.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    found = made.withColumn("turns", chat.read_chat(F.col("formatted"))).collect()
    assert len(found) == len(digests) == len(conversations)
    for r in found:
        expected = _expected(conversations[r.conv_id])
        assert [tuple(t) for t in r.turns] == expected
        # Cut the formatted text by the mask alone; only marks inside texts carry a backslash more.
        at, learned = 0, []
        for skip, learn in r.mask:
            learned.append(r.formatted[at + skip:at + skip + learn])
            at += skip + learn
        assert r.formatted[at:] == chat.CLOSE
        texts = [t for role, t in expected if role == "assistant"]
        escaped = "".join(t.replace("<turn", "\\<turn").replace("</turn>", "\\</turn>").replace("<next>", "\\<next>")
                          for t in texts)
        assert "".join(learned) == escaped
        d = digests[r.conv_id]
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert tuple(d)[1:] == (len(expected), sha("".join(f"{a}\n{b}\n" for a, b in expected)), len("".join(texts)),
                                sha("".join(texts)), len(r.formatted))


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = [(1, 2, "user", "b"), (1, 1, "user", "a"), (1, 3, "assistant", "c")]
    made = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert made.first().formatted == "<turn user>\na\n<next>\nb\n</turn>\n<turn assistant>\nc\n</turn>\n"
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
