"""Formatted conversations are read back exactly. All turns are made up for these tests."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from equilake.llm.chats import CONTROLS, END, SEPARATOR, START, chat_digests, format_chats, learnt_text, read_turns

TURNS = "conv_id long, turn long, role string, text string, formatted string, turns int"


def conversations():
    draw = random.Random(8)
    bits = [*CONTROLS, "\\", "<", "[", "s>", "INST]", "|im_end|>", "é", "日本", "\n", " ", "word"]
    rows = [(c, t, draw.choice(["user", "assistant", "assistant", "tool<s>", None]),
             "".join(draw.choices(bits, k=draw.randrange(9)))) for c in range(120) for t in range(draw.randrange(1, 9))]
    rows += [(500, 0, "user", None), (500, 1, "assistant", ""), (501, None, "assistant", "x"), (None, 0, None, None),
             (502, 3, "user", "b"), (502, 3, "user", "a"), (502, 3, "user", "a"), (502, 1, "assistant", "é" * 90000),
             *((503, i, "user" if i % 3 else "assistant", f"turn {i}") for i in range(3000))]
    draw.shuffle(rows)
    return rows


def in_order(rows):
    chats = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] or -1, r[2] or "", r[3] or "")):
        chats.setdefault(conv, []).append((role or "", text or ""))
    return chats


def test_turns_and_learnt_texts_come_back(spark):
    rows = conversations()
    made = format_chats(spark.createDataFrame([(*r, "f", 1) for r in rows], TURNS).repartition(5))
    back = made.select("*", read_turns(F.col("formatted")).alias("turns"),
                       learnt_text(F.col("formatted"), F.col("loss")).alias("learnt")).collect()
    want = in_order(rows)
    assert {r.conv_id for r in back} == set(want) and len(back) == len(want)
    for row in back:
        turns = want[row.conv_id]
        assert [tuple(t) for t in row.turns] == turns
        assert row.learnt == "".join(text for role, text in turns if role == "assistant")
        assert len(row.loss) == sum(role == "assistant" for role, _ in turns)
        # Neighbouring turns of one role share a header, and nothing else looks like a mark.
        blocks = sum(1 for _ in groupby(role for role, _ in turns))
        assert row.formatted.count(START) == row.formatted.count(END) == blocks
        assert row.formatted.count(SEPARATOR) == len(turns)
        assert not any(c in row.formatted for c in CONTROLS[3:])


def test_text_without_marks_stays_as_it_is(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Is 1 < 2?"), (1, 1, "assistant", "Yes [sic] \\o/")],
                                  "conv_id long, turn long, role string, text string")
    row = format_chats(turns).first()
    assert row.formatted == (f"{START}user{SEPARATOR}Is 1 < 2?{END}{START}assistant{SEPARATOR}Yes [sic] \\o/{END}")
    assert [row.formatted[s.start:s.end] for s in row.loss] == ["Yes [sic] \\o/"]


def test_digests(spark):
    rows = conversations()
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame([(*r, "f", 1) for r in rows], TURNS)).collect()}
    for conv, turns in in_order(rows).items():
        said = "".join(text for role, text in turns if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in turns), said)]
        assert tuple(found[conv])[1:5] == (len(turns), digests[0], len(said), digests[1])


def test_no_conversations(spark):
    assert chat_digests(spark.createDataFrame([], TURNS)).count() == 0
