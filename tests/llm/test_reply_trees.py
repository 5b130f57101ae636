"""Paths, ranking and formatting of reply trees. All messages are made up."""

import pytest

from spokeline.llm.reply_trees import branches, format_trees, read_loss, read_turns

MESSAGES = "tree string, node bigint, parent bigint, role string, text string, score double"


def formatted(spark, rows, **options):
    out = format_trees(spark.createDataFrame(rows, MESSAGES), **options)
    read = out.select("tree", "score", read_turns(out.formatted).alias("turns"), read_loss(out.formatted, out.loss).alias("loss"))
    return sorted((r.tree, r.score, [tuple(t) for t in r.turns], r.loss) for r in read.collect())


def test_best_branches(spark):
    rows = [("t", 1, None, "user", "q", None), ("t", 2, 1, "assistant", "good", 2.0), ("t", 3, 1, "assistant", "bad", 1.0),
            ("t", 4, 2, "user", "thanks", 0.5), ("s", 9, 77, "assistant", "alone", None)]
    best = [("s", 0.0, [("assistant", "alone")], ["alone"]), ("t", 2.5, [("user", "q"), ("assistant", "good"), ("user", "thanks")], ["good"])]
    assert formatted(spark, rows) == best
    assert len(formatted(spark, rows, best=5)) == 3


def test_control_strings_come_back(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_start|>", "<\\\\|x", "a\\|b <|", "😀 é\n", "", None]
    roles = ["assistant", "us%0Aer\n", "%", "<|im_end|>", None, "assistant", "assistant"]
    rows = [("t", k, k - 1 if k else None, r, t, 0.0) for k, (r, t) in enumerate(zip(roles, texts))]
    [(_, _, turns, loss)] = formatted(spark, rows)
    assert turns == [(r or "", t or "") for r, t in zip(roles, texts)]
    assert loss == [texts[0], "", ""]


def test_long_thread_and_circle(spark):
    rows = [("t", k, k - 1 if k else None, "user", "x", 0.0) for k in range(300)]
    assert branches(spark.createDataFrame(rows, MESSAGES)).count() == 300
    with pytest.raises(ValueError, match="circle"):
        branches(spark.createDataFrame([("t", 1, 2, "u", "", 0.0), ("t", 2, 1, "u", "", 0.0)], MESSAGES))


def test_empty_table(spark):
    assert formatted(spark, []) == []
