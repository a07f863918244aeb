r"""Turn reply trees into training conversations with a mask for the text to learn from.

Messages point at the message they answer. Repeated self-joins, each doubling the distance covered,
list every path from a last reply up to its opening message; the best-scored paths of a conversation
are each written as one string:

    <|user|>text<|end|><|assistant|>text<|end|>

Control strings inside a text (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get an ``&`` after their first
character, and one more where some are there already, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import ensure_checkpoint_dir

END = "<|end|>"


def escape(text: Column) -> Column:
    """Make control strings in ``text`` harmless; ``unescape`` gives the text back."""
    text = F.regexp_replace(text, r"<(&*)(\||/?s>)", r"<&$1$2")
    return F.regexp_replace(text, r"\[(&*)(/?INST\])", r"[&$1$2")


def unescape(text: Column) -> Column:
    text = F.regexp_replace(text, r"<&(&*)(\||/?s>)", r"<$1$2")
    return F.regexp_replace(text, r"\[&(&*)(/?INST\])", r"[$1$2")


def reply_paths(links: DataFrame) -> DataFrame:
    """Every path from a leaf to its root: one row ``(conv, leaf, node, up)`` per message on it.

    ``links`` holds ``(conv, node, parent)``. ``up`` counts the steps from the leaf. Each join doubles the
    distance covered, so a conversation of n messages takes log2(n) joins. A parent that is missing ends
    the path; a loop of parents is walked once.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    same = lambda a, b, x, y: a["conv"].eqNullSafe(b["conv"]) & (a[x] == b[y])
    parents = links.select("conv", F.col("parent").alias("node"))
    children = links.alias("c")
    leaves = children.join(parents.alias("p"), F.expr("c.conv <=> p.conv AND c.node = p.node"), "left_anti")
    paths = leaves.select("conv", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    known = links.select("conv", F.col("node").alias("known"))
    jumps = links.join(known, same(links, known, "parent", "known"), "left_semi").select("conv", "node", F.col("parent").alias("to"))
    longest = links.groupBy("conv").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < longest:
        jumps = jumps.checkpoint()
        hop = jumps.select(F.col("conv").alias("hop_conv"), F.col("node").alias("hop_from"), F.col("to").alias("hop_to"))
        on = F.col("conv").eqNullSafe(F.col("hop_conv"))
        further = paths.join(hop, on & (F.col("node") == F.col("hop_from"))).select(
            "conv", "leaf", F.col("hop_to").alias("node"), (F.col("up") + step).alias("up")
        )
        paths = paths.unionByName(further).checkpoint()
        jumps = jumps.join(hop, on & (F.col("to") == F.col("hop_from"))).select("conv", "node", F.col("hop_to").alias("to"))
        step *= 2
    return paths.groupBy("conv", "leaf", "node").agg(F.min("up").alias("up"))


def format_replies(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of every conversation, each as one formatted string.

    ``messages``: ``conv_id``, ``message_id`` (unique in its conversation), ``parent_id`` (NULL for an opening
    message), ``role``, ``text``, ``score``; further columns are ignored. A path's rank is its mean score, NULL
    counting as 0; ties go to the smaller last message id. NULL roles and texts are written as empty,
    and rows without a conversation id form one conversation.

    Returns ``(conv_id, branch, formatted, loss_spans)``; the spans mark the assistant texts, in code
    points of ``formatted``, end exclusive.
    """
    nodes = messages.select(
        F.col("conv_id").alias("conv"), F.col("message_id").alias("node"), F.col("parent_id").alias("parent"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
    ).checkpoint()
    paths = reply_paths(nodes.select("conv", "node", "parent"))
    scored = paths.alias("p").join(nodes.alias("n"), F.expr("p.conv <=> n.conv AND p.node = n.node"))
    ranked = scored.groupBy("p.conv", "p.leaf").agg(F.avg("n.score").alias("score"))
    best = Window.partitionBy("conv").orderBy(F.desc("score"), "leaf")
    chosen = ranked.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    steps = paths.alias("p").join(chosen.alias("c"), F.expr("p.conv <=> c.conv AND p.leaf = c.leaf")).select(
        "p.conv", "p.node", F.struct("c.branch", "p.up").alias("place"), F.lit(None).cast("struct<role:string,text:string>").alias("said")
    )
    texts = messages.select(
        F.col("conv_id").alias("conv"), F.col("message_id").alias("node"), F.lit(None).cast("struct<branch:int,up:int>").alias("place"),
        F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    # Texts move once: all later steps group within the conversation they were dealt out by.
    turns = (
        texts.unionByName(steps).repartition("conv")
        .groupBy("conv", "node").agg(F.max("said").alias("said"), F.collect_list("place").alias("places"))
        .select("conv", "said", F.explode("places").alias("place"))
        .select("conv", "place.branch", "place.up", F.col("said.role").alias("role"), escape(F.col("said.text")).alias("body"))
        .withColumn("head", F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>")))
    )
    order = Window.partitionBy("conv", "branch").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("head") + F.length("body") + len(END)).over(order) - len(END)
    placed = turns.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.length("body"))
    loss = F.when(F.col("role") == "assistant", F.struct("start", "end"))
    return (
        placed.groupBy("conv", "branch")
        .agg(
            F.array_sort(F.collect_list(F.struct("end", F.concat("head", "body", F.lit(END)).alias("turn"), "up"))).alias("turns"),
            F.array_sort(F.collect_list(loss)).alias("loss_spans"),
        )
        .select(F.col("conv").alias("conv_id"), "branch", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")
    )


def link_turns(conversations: DataFrame) -> DataFrame:
    """Linear conversations ``(conv_id, turn, role, text)`` as reply trees: each turn answers the one before.

    Rows with equal turn numbers follow each other by role and text, so repeated rows stay in.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("message_id"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.withColumns({"parent_id": parent, "score": F.lit(0.0)})


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns that a formatted conversation holds, exactly as they went in."""
    parts = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda t: F.struct(
            F.url_decode(F.regexp_extract(t, r"^<\|([^|]*)\|>", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"^<\|[^|]*\|>", "")).alias("text"),
        ),
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and report what can be read back from each: turns and learnt text."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return (
        format_replies(link_turns(conversations))
        .withColumns({"turns": read_turns(F.col("formatted")), "learnt": F.array_join(learnt, "")})
        .select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
