"""Structured Streaming jobs over survey deliveries and revisions.

Each ``run_*`` function reads Parquet deliveries from ``source`` (a folder or glob) as a stream,
processes them in micro-batches with a checkpoint at ``checkpoint``, writes its table below ``out``
and returns the table as it stands after the last batch. Runs use the ``availableNow`` trigger, so a
scheduled run processes everything delivered so far and stops; a later run with the same checkpoint
continues where the last one stopped. The ``stream_*`` functions run a job over a table folder in a
fresh work folder and return its final table.

Exactly-once output comes from Spark's file sink log (append jobs) or from batch-id-named output
folders written in ``foreachBatch`` (see :mod:`panelforge.streaming.tables`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import study
from panelforge.functions.missing import sentinel_to_null
from panelforge.operators.keyed import first_per_key
from panelforge.operators.profile import missing_count_columns, profile_from_counts
from panelforge.plans import panel, quality, revisions
from panelforge.plans.reports import latest_reports
from panelforge.session import STATE_STORE, work_folder
from panelforge.sources.releases import publish, read_release
from panelforge.sources.tables import cast_to_raw_schema, read_labels, read_rules, read_survey, table_path
from panelforge.streaming.tables import BatchAppendTable, VersionedTable

ID, YEAR, REC = study.ENTITY, study.PERIOD, study.RECORD

STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
# Files that the jobs over a table folder take at once. Every batch opens and saves the whole state and starts a job of
# its own, and one small file keeps one core busy, so a backlog taken file by file costs far more than its rows.
FILES_PER_BATCH = 64


def _stream(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    schema = spark.read.parquet(source).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


def _raw_stream(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    return cast_to_raw_schema(_stream(spark, source, max_files).select(*study.RAW_COLUMNS))


def _await(writer, checkpoint: str) -> None:
    """Run the query over everything delivered so far, its state kept on disk and not in executor memory."""
    conf = SparkSession.active().conf
    before = conf.get(STORE_KEY)
    conf.set(STORE_KEY, STATE_STORE)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        conf.set(STORE_KEY, before)


def _schema_of(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in df.schema.fields])


# ---------------------------------------------------------------------------------------------
# Ingest with cross-batch dedupe (append, exactly-once file sink)


def run_ingest_waves(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Clean sentinels and keep one row per rec_no, however copies are spread over batches."""
    cleaned = sentinel_to_null(_raw_stream(spark, source, max_files), study.NO_ANSWER)
    # Keyed state of every rec_no seen: copies arriving in any later batch are dropped.
    deduped = cleaned.dropDuplicates([REC])
    _await(deduped.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------------------------
# Keyed upserts (each batch adds its winners; reading merges them)


def run_latest_report(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Per (idnum, year) the record with the latest received_at (ties: highest rec_no)."""
    stream = _raw_stream(spark, source, max_files)
    schema = _schema_of(sentinel_to_null(read_like(spark, stream), study.NO_ANSWER))
    table = BatchAppendTable(spark, out, schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.write(latest_reports(sentinel_to_null(batch, study.NO_ANSWER)), batch_id)

    _await(stream.writeStream.foreachBatch(add), checkpoint)
    return table.read_merged(latest_reports)


def read_like(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """An empty static frame with the stream's schema."""
    return spark.createDataFrame([], stream.schema)


def run_council_spells(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Council spells kept current: the chosen report per establishment is always its lowest rec_no,
    so a late record with a lower rec_no replaces the earlier choice and its 24 rows."""
    stream = _raw_stream(spark, source, max_files)
    report_schema = T.StructType([
        T.StructField(REC, T.LongType()), T.StructField(ID, T.LongType()),
        T.StructField(YEAR, T.IntegerType()), T.StructField("fycoun_c", T.IntegerType()),
    ])
    reports = BatchAppendTable(spark, os.path.join(out, "reports"), report_schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        reports.write(panel.council_first_reports(panel.clean_panel(batch)).select(REC, ID, YEAR, "fycoun_c"), batch_id)

    _await(stream.writeStream.foreachBatch(add), checkpoint)
    first = reports.read_merged(lambda rows: first_per_key(rows, [ID], REC).select(REC, ID, YEAR, "fycoun_c"))
    return panel.council_spells_from_reports(first)


def _winner_schema(spark: SparkSession, revisions_df: DataFrame) -> T.StructType:
    return _schema_of(revisions.winning_revisions(spark.createDataFrame([], revisions_df.schema)))


def merge_winners(winners: DataFrame) -> DataFrame:
    """One winner per key from the batches' winners: counts add up, the later-dated revision (then higher id) wins."""
    best = winners.groupBy(ID, YEAR).agg(
        F.sum("revisions").alias("revisions"),
        F.max(F.struct("revised_at", "rev_id", "action", *study.CODED_COLUMNS)).alias("w"),
    )
    return best.select(ID, YEAR, F.col("revisions").cast("long").alias("revisions"), "w.*")


def run_revision_merge(
    spark: SparkSession, source: str, survey: DataFrame, out: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Collect the winning revisions of a stream of revision files, and write the panel with them applied.

    Each run publishes the panel once, whole, after its last batch (``read_release(spark, <out>/panel, "panel")``)."""
    stream = _stream(spark, source, max_files)
    winners = BatchAppendTable(spark, os.path.join(out, "winners"), _winner_schema(spark, stream))

    def add(batch: DataFrame, batch_id: int) -> None:
        winners.write(revisions.winning_revisions(batch), batch_id)

    _await(stream.writeStream.foreachBatch(add), checkpoint)
    path = os.path.join(out, "panel")
    publish(spark, path, {"panel": revisions.apply_revisions(survey, winners.read_merged(merge_winners))})
    return read_release(spark, path, "panel")


# ---------------------------------------------------------------------------------------------
# Running aggregates (state store, complete output per batch)


def run_missing_profile(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Running missing counts of the profiled columns; every delivered row counts once."""
    stream = sentinel_to_null(_raw_stream(spark, source, max_files), study.NO_ANSWER)
    counts = stream.agg(*missing_count_columns(stream, study.PROFILED_COLUMNS))
    table = VersionedTable(spark, out, _schema_of(read_like(spark, counts)))

    def save(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    _await(counts.writeStream.outputMode("complete").foreachBatch(save), checkpoint)
    return profile_from_counts(table.read(), study.PROFILED_COLUMNS)


def arrival_columns(df: DataFrame) -> list:
    """delivery_month (UTC calendar month of received_at) and the late flag (on or after 1 July of
    the following year, UTC)."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    utc_wall = F.to_utc_timestamp(F.col("received_at"), tz)
    month = F.trunc(F.to_date(utc_wall), "month")
    cutoff = F.make_timestamp(F.col(YEAR) + 1, F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return [month.alias("delivery_month"), (F.col("received_at") >= cutoff).alias("late")]


def run_wave_arrivals(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Records per survey year and delivery month, with late returns; copies count once."""
    stream = _raw_stream(spark, source, max_files).dropDuplicates([REC])
    counts = stream.select(YEAR, *arrival_columns(stream)).groupBy(YEAR, "delivery_month").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("late")).alias("late")
    )
    table = VersionedTable(spark, out, _schema_of(read_like(spark, counts)))

    def save(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    _await(counts.writeStream.outputMode("complete").foreachBatch(save), checkpoint)
    return table.read()


# ---------------------------------------------------------------------------------------------
# Validation and the maintained sample (per-batch folders)


def run_quarantine(
    spark: SparkSession, source: str, labels: DataFrame, out: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Quarantine invalid records with reasons and pass valid ones to the clean table."""
    stream = _raw_stream(spark, source, max_files).dropDuplicates([REC])
    reason_schema = T.StructType([T.StructField(REC, T.LongType()), T.StructField("reason", T.StringType())])
    bad = BatchAppendTable(spark, os.path.join(out, "quarantine"), reason_schema)
    good = BatchAppendTable(spark, os.path.join(out, "clean"), _schema_of(read_like(spark, stream)))
    labels = labels.cache()

    def split(batch: DataFrame, batch_id: int) -> None:
        # The stream has dropped all copies, so each record's own reasons decide where it goes.
        judged = quality.quarantine_reasons(batch, labels).cache()
        bad.write(quality.reason_rows(judged), batch_id)
        good.write(quality.split_valid(judged), batch_id)
        judged.unpersist()

    _await(stream.writeStream.foreachBatch(split), checkpoint)
    return bad.read()


def run_analysis_sample(
    spark: SparkSession, source: str, rules: DataFrame, out: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Append each batch's eligible records, and write the sample over all of them once at the end (time
    ranks depend on every eligible establishment seen so far), as the release ``<out>/sample``."""
    stream = _raw_stream(spark, source, max_files)
    cols = [REC] + [c for c in study.SAMPLE_COLUMNS if c != "time"]
    eligible_schema = _schema_of(panel.eligible_records(panel.clean_panel(read_like(spark, stream)), rules).select(*cols))
    eligible = BatchAppendTable(spark, os.path.join(out, "eligible"), eligible_schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        eligible.write(panel.eligible_records(panel.clean_panel(batch), rules).select(*cols), batch_id)

    _await(stream.writeStream.foreachBatch(add), checkpoint)
    path = os.path.join(out, "sample")
    publish(spark, path, {"sample": panel.sample_from_eligible(eligible.read())})
    return read_release(spark, path, "sample")


# ---------------------------------------------------------------------------------------------
# The jobs over a table folder


def _survey_glob(folder: str) -> str:
    return table_path(folder, "survey_waves*")


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_folder(spark, name)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_ingest_waves(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-ingest")
    return run_ingest_waves(spark, _survey_glob(folder), out, ckpt, FILES_PER_BATCH)


def stream_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-latest")
    return run_latest_report(spark, _survey_glob(folder), out, ckpt, FILES_PER_BATCH)


def stream_council_spells(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-council")
    return run_council_spells(spark, _survey_glob(folder), out, ckpt, FILES_PER_BATCH)


def stream_revision_merge(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-revisions")
    source = table_path(folder, "wave_revisions*")
    return run_revision_merge(spark, source, read_survey(spark, folder), out, ckpt, FILES_PER_BATCH)


def stream_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-missing")
    return run_missing_profile(spark, _survey_glob(folder), out, ckpt, FILES_PER_BATCH)


def stream_wave_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-arrivals")
    return run_wave_arrivals(spark, _survey_glob(folder), out, ckpt, FILES_PER_BATCH)


def stream_quarantine_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-quarantine")
    return run_quarantine(spark, _survey_glob(folder), read_labels(spark, folder), out, ckpt, FILES_PER_BATCH)


def stream_analysis_sample(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-sample")
    return run_analysis_sample(spark, _survey_glob(folder), read_rules(spark, folder), out, ckpt, FILES_PER_BATCH)
