"""Reply trees as training conversations.

Messages form trees: each names the message it replies to. Iterated self-joins
follow the replies from every leaf to its root, each time over twice the distance,
so that a thread of a thousand messages takes ten joins. Branches are ranked by
the sum of their messages' scores; each chosen path becomes one conversation:

    <|im_start|>role
    text<|im_end|>

Control strings inside a text are escaped reversibly: ``<|`` becomes ``<\\|``,
``<\\|`` becomes ``<\\\\|`` and so on. Every step is a SQL function or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spokeline.operators.stored import store

START, END = "<|im_start|>", "<|im_end|>\n"
MOST_ROUNDS = 40  # paths of up to 2 ** 40 messages


def turns_as_replies(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``(tree, node, parent, role, text, score)`` of conversations given turn by turn.

    Each turn replies to the one before it. Rows that repeat a turn stay, one
    after the other; a null turn comes first, a null role or text is empty.
    """
    rows = turns.select(
        F.col(conv_col).alias("tree"), F.col(turn_col).alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))),
    )
    place = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "role", "text"))
    node = F.struct("tree", "place")
    return rows.withColumn("place", place).select(
        "tree",
        node.alias("node"),
        F.when(F.col("place") > 1, F.struct("tree", (F.col("place") - 1).alias("place"))).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def branches(messages: DataFrame) -> DataFrame:
    """``(leaf, node, above)``: every message on the path from each leaf to its root, ``above`` steps up.

    ``messages`` has a unique ``node`` and the ``parent`` it replies to. A parent
    that is missing from the table is taken as none. Messages that reply to each
    other in a circle are an error.
    """
    nodes = messages.select("node", "parent")
    replies = nodes.where(F.col("parent").isNotNull())
    leaves = nodes.join(replies.select(F.col("parent").alias("node")), "node", "left_anti")
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("above"))
    hops = store(replies.join(nodes.select(F.col("node").alias("parent")), "parent").select("node", "parent"), "hops")
    for round_ in range(MOST_ROUNDS):
        if hops.rows.isEmpty():
            return paths
        higher = paths.join(hops.rows, "node").select("leaf", F.col("parent").alias("node"), F.col("above") + 2**round_)
        paths = store(paths.union(higher), "paths").rows
        next_ = hops.rows.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        after = store(hops.rows.join(next_, "parent").select("node", F.col("top").alias("parent")), "hops")
        hops.discard()
        hops = after
    raise ValueError("some messages reply to each other in a circle")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _written_role(role: Column) -> Column:
    """The role on one line."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_trees(messages: DataFrame, best: int = 1, learn_role: str = "assistant") -> DataFrame:
    """``(tree, score, formatted, loss)``: the ``best`` branches of every tree as conversations.

    ``messages`` is ``(tree, node, parent, role, text, score)``. ``loss`` holds the
    ``(start, end)`` of the texts to learn, those of ``learn_role``, in code points
    of ``formatted``. Branches of equal score are taken in the order of their
    leaves; an empty table gives no rows.
    """
    messages = store(messages, "messages").rows
    paths = branches(messages)
    scored = paths.join(messages.select("node", "tree", F.coalesce("score", F.lit(0.0)).alias("score")), "node")
    scored = scored.groupBy("leaf").agg(F.first("tree").alias("tree"), F.sum("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = scored.withColumn("rank", rank).where(F.col("rank") <= best)

    turn = F.struct(
        (-F.col("above")).alias("place"),
        _written_role(F.coalesce("role", F.lit(""))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("learn"),
    )
    turns = (
        paths.join(chosen.select("leaf"), "leaf", "left_semi")
        .join(messages.select("node", "role", "text"), "node")
        .groupBy("leaf")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def mask(done, t):
        begin = done["at"] + len(START) + F.char_length(t["role"]) + 1
        end = begin + F.char_length(t["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(t["learn"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    written = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END)))
    return chosen.join(turns, "leaf").select(
        "tree", "score", F.array_join(written, "").alias("formatted"), F.aggregate("turns", none, mask)["spans"].alias("loss")
    )


def read_turns(formatted: Column) -> Column:
    """The conversation's ``(role, text)``, as they were before formatting."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(
        F.slice(parts, 2, F.size(parts) - 1),
        lambda p: F.struct(
            _read_role(F.substring_index(p, "\n", 1)).alias("role"),
            unescaped(
                F.substring(
                    p,
                    F.char_length(F.substring_index(p, "\n", 1)) + 2,
                    F.char_length(p) - F.char_length(F.substring_index(p, "\n", 1)) - 1 - len(END),
                )
            ).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
