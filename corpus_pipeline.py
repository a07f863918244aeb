"""Clean a text corpus and turn it into token ids, stage by stage.

Every stage reads what the one before it kept. All but the last return the columns of the documents
table, so stages can be left out, repeated or run on their own.

NULL and empty texts are never toxic, similar or leaked, hold no secrets, and become no tokens: their rows pass all stages.
Repeated rows are judged alike; texts that are equal are near duplicates, so one of them stays.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.benchmarks import drop_leaks
from panelforge.llm.jaccard import keep_one_of_each
from panelforge.llm.pieces import encode_and_decode, read_model
from panelforge.llm.secrets import redact_secrets
from panelforge.llm.toxicity import drop_toxic
from panelforge.session import table_folder
from panelforge.sources.sinks import read_note, state_of, write_note
from panelforge.sources.tables import read_table, table_path


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, taught by the labels of the folder, finds toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word n-grams."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain most of a benchmark item."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by marks; all documents stay."""
    return redact_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts: ``(doc_id, lang, source, ids, lossless)``. ``lossless``: the ids decode to the very text."""
    coded = docs.withColumn("coded", encode_and_decode(F.col("text"), read_model()))
    same = F.col("coded.decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "coded.ids", same.alias("lossless"))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents in ``folder``. Each stage's rows are written below the shared work folder.

    A run that was stopped goes on after its last finished stage, unless a table has changed since. A run that was
    finished leaves one set of tables, which the next run writes anew.
    """
    out = table_folder(spark, "corpus", folder)
    sources = state_of(spark, [table_path(folder, name) for name in ("documents", "labels", "benchmark")])
    note = read_note(spark, f"{out}/progress")
    before = json.loads(note) if note else {}
    done = before["done"] if before.get("sources") == sources and len(before["done"]) < len(STAGES) else []
    docs = read_table(spark, folder, "documents")
    for k, (name, stage) in enumerate(STAGES):
        if name not in done:
            stage(spark, docs, folder).write.mode("overwrite").parquet(f"{out}/{name}")
            done = [n for n, _ in STAGES[: k + 1]]
            write_note(spark, f"{out}/progress", json.dumps({"sources": sources, "done": done}))
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
