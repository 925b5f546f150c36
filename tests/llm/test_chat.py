"""Event folding and the reversible chat template, on invented logs with marker-like texts."""

import random

from wxspark.llm.chat import fold_events, read_back, render

#: Made-up texts that look like markers or escapes of this and other templates.
ODD = ["<|end|>\n", "\\", "\\p", "|>\n", "<|assistant|>\n", "\\### Assistant: </turn> ok", "", None, "é🙂\n\n", "a|b\\b"]


def test_log_folds_to_final_messages(spark):
    rows = [
        (1, 0, 0, "message", "user", "draft"), (1, 0, 5, "edit", "user", "ques"), (1, 0, 6, "delta", None, "tion"), (1, 0, 7, "delta", None, None),
        (1, 1, 1, "message", "assistant", ""), (1, 1, 2, "delta", "assistant", "bad"), (1, 1, 8, "regenerate", "assistant", "go"),
        (1, 1, 9, "delta", "assistant", "od"), (1, 2, 3, "delta", "user", "late "), (1, 2, 4, "delta", "user", "start"), (None, 0, 1, "message", None, None),
    ]
    random.Random(1).shuffle(rows)
    log = spark.createDataFrame(rows, "conv_id long, message int, seq long, kind string, role string, text string")
    got = {(r.conv_id, r.message): (r.role, r.text) for r in fold_events(log).collect()}
    assert got == {(1, 0): ("user", "question"), (1, 1): ("assistant", "good"), (1, 2): ("user", "late start"), (None, 0): ("", "")}


def test_every_text_comes_back(spark):
    rng = random.Random(2)
    rows = [(c, m, rng.choice(["user", "assistant", None, "a|\\b"]), rng.choice(ODD) if rng.random() < 0.9 else "x" * 50_000) for c in range(30) for m in range(rng.randrange(1, 9))]
    messages = spark.createDataFrame([(*r, "f") for r in rows], "conv_id long, message int, role string, text string, formatted string")
    back = {r.conv_id: r for r in read_back(render(messages)).collect()}
    for conv in range(30):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in back[conv].turns] == own
        assert back[conv].loss_text == "".join(t for role, t in own if role == "assistant")


def test_empty_log(spark):
    log = spark.createDataFrame([], "conv_id long, message int, seq long, kind string, role string, text string")
    assert read_back(render(fold_events(log))).count() == 0
