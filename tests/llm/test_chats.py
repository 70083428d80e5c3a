"""Chat formatting: what goes in comes back, and only replies are trained on."""

import hashlib
import random

from careops.llm import chats

rnd = random.Random(8)
#: Made-up turns full of the template's own marks, escaped and cut in odd places.
BITS = ["<", "/", "s>", "[", "INST]", "</s>", "[/INST]", "[INST]", "\\", "$1", "\n", " ", "hello", "é😀", "<s>", "<\\/s>"]


def made_up():
    rows = []
    for chat in range(40):
        for turn in range(rnd.randrange(1, 9)):
            role = rnd.choice(["user", "assistant", "assistant", "system", "</s>", "", None])
            rows.append((chat, turn, role, rnd.choice([None, "", "".join(rnd.choices(BITS, k=12))]), "x"))
    return rows + [(None, 0, "user", "no chat", "x"), (41, 1, "user", "twice", "x"), (41, 1, "user", "twice", "x")]


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_turns_and_trained_texts_come_back(spark):
    rows = made_up()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chat string").repartition(3)
    got = {r["conv_id"]: r for r in chats.chat_digests(turns).collect()}
    assert len(got) == len({r[0] for r in rows})
    for chat, found in got.items():
        said = [(r[2] or "", r[3] or "") for r in rows if r[0] == chat]
        replies = [t for role, t in said if role == "assistant"]
        assert found["n_turns"] == len(said) and found["turns_sha256"] == digest(f"{r}\n{t}\n" for r, t in said)
        assert found["loss_chars"] == len("".join(replies)) and found["loss_sha256"] == digest(replies)


def test_an_example_ends_with_its_reply(spark):
    turns = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "first"), (1, 2, "user", "</s>"), (1, 3, "assistant", "second"), (1, 4, "user", "bye")],
                                  "conv_id long, turn int, role string, text string")
    got = sorted(chats.training_examples(chats.format_chats(turns)).collect(), key=lambda r: r["example"])
    start = "[INST]user[/INST]q</s>[INST]assistant[/INST]first</s>"
    assert got[0]["text"] == start
    assert got[1]["text"] == start + "[INST]user[/INST]<\\/s></s>[INST]assistant[/INST]second</s>"
    assert [r["text"][r["loss_start"]:][:r["loss_chars"]] for r in got] == ["first", "second", ""]
    assert [r["whole"] for r in got] == [False, False, True]


def test_empty_table_and_native_plan(spark):
    turns = spark.createDataFrame(made_up(), "conv_id long, turn long, role string, text string, x string")
    assert chats.chat_digests(turns.where("false")).count() == 0
    plan = chats.chat_digests(spark.range(3).selectExpr("id as conv_id", "id as turn", "'user' as role", "'a' as text"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
