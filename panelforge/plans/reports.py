"""Descriptive jobs over the raw panel and the analysis sample: coverage, attrition, duplicates,
conflicts, cell sizes, pay profiles and approximate distributions.

Every job is a handful of aggregations. Where a per-establishment window is used it runs over at
most one row per establishment and year (after aggregation), never over raw rows, so the hot
establishment costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from panelforge import study
from panelforge.functions.missing import sentinel_to_null, strip
from panelforge.functions.recode import code_indicator, post_event_flag
from panelforge.operators.fill import fill_gaps
from panelforge.operators.grid import expand_fixed_range
from panelforge.operators.joins import broadcast_if_small, semi_join
from panelforge.plans import panel
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_labels, read_rules, read_survey

ID, YEAR, REC = study.ENTITY, study.PERIOD, study.RECORD

# Relative accuracy parameter of the approximate percentiles (rank error about 1 / accuracy).
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.005


def _clean(spark, folder):
    return panel.clean_panel(read_survey(spark, folder))


def _sample(spark, folder):
    return panel.analysis_sample(read_survey(spark, folder), read_rules(spark, folder))


# ---------------------------------------------------------------------------------------------
# Approximate distributions (mergeable sketches, one pass, no sort)


def approx_pay_quantiles_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    q = F.percentile_approx("average_pay", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    out = _sample(spark, folder).groupBy("sector").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("sector", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def approx_distinct_establishments_by_year(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_survey(spark, folder).where(F.col(ID).isNotNull() & F.col(YEAR).isNotNull())
    return rows.groupBy(YEAR).agg(
        F.approx_count_distinct(ID, DISTINCT_RSD).cast("long").alias("establishments"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_employment_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    rows = _clean(spark, folder).where(F.col(YEAR).isNotNull() & F.col("empt_c").isNotNull())
    q = F.percentile_approx("empt_c", [0.5, 0.9], PERCENTILE_ACCURACY)
    out = rows.groupBy(YEAR).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(YEAR, "rows", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


# ---------------------------------------------------------------------------------------------
# Panel structure


def _id_years(spark, folder) -> DataFrame:
    """Distinct (idnum, year) pairs with both known: at most one row per establishment-year."""
    raw = read_survey(spark, folder)
    return raw.where(F.col(ID).isNotNull() & F.col(YEAR).isNotNull()).select(ID, YEAR).distinct()


def panel_attrition_by_year(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _id_years(spark, folder)
    w = Window.partitionBy(ID).orderBy(YEAR)
    marked = pairs.select(
        ID, YEAR,
        F.lag(YEAR).over(w).alias("prev"),
        F.lead(YEAR).over(w).alias("next"),
    )
    return marked.groupBy(YEAR).agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("prev").isNull()).alias("entering"),
        F.count_if(F.col("prev") == F.col(YEAR) - 1).alias("continuing"),
        F.count_if(F.col("next").isNull()).alias("leaving"),
    )


def establishment_panel_summary(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_survey(spark, folder).where(F.col(ID).isNotNull())
    per_year = raw.groupBy(ID, YEAR).agg(F.count(F.lit(1)).alias("n"))
    out = per_year.groupBy(ID).agg(
        F.sum("n").alias("records"),
        F.count(YEAR).alias("years"),
        F.min(YEAR).alias("first_year"),
        F.max(YEAR).alias("last_year"),
    )
    return out.select(
        ID, F.col("records").cast("long"), F.col("years").cast("long"), "first_year", "last_year",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("int").alias("gaps"),
    )


def establishment_year_grid(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_survey(spark, folder).where(F.col(ID).isNotNull())
    grid = expand_fixed_range(raw, ID, YEAR, study.SURVEY_FIRST_YEAR, study.SURVEY_LAST_YEAR)
    counts = raw.where(F.col(YEAR).between(study.SURVEY_FIRST_YEAR, study.SURVEY_LAST_YEAR)).groupBy(ID, YEAR).agg(
        F.count(F.lit(1)).alias("records")
    )
    out = grid.join(counts, [ID, YEAR], "left")
    return out.select(ID, F.col(YEAR).cast("int").alias(YEAR), F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_survey(spark, folder).where(F.col(ID).isNotNull() & F.col(YEAR).isNotNull())
    per_rec = rows.groupBy(ID, YEAR, REC).agg(F.count(F.lit(1)).alias("n"))
    out = per_rec.groupBy(ID, YEAR).agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_records"))
    return out.where(F.col("records") > 1).select(
        ID, YEAR, F.col("records").cast("long"), F.col("distinct_records").cast("long"),
        (F.col("records") - F.col("distinct_records")).cast("long").alias("copies"),
    )


def dedupe_delivered_copies(spark: SparkSession, folder: str) -> DataFrame:
    return read_survey(spark, folder).dropDuplicates([REC]).select(*study.RAW_COLUMNS)


def latest_report_per_establishment_year(spark: SparkSession, folder: str, text: bool = True) -> DataFrame:
    """Each establishment's latest record of a year, with or without its free text."""
    survey = read_survey(spark, folder)
    return latest_reports(sentinel_to_null(survey if text else survey.drop("activity_txt"), study.NO_ANSWER))


def latest_reports(clean: DataFrame) -> DataFrame:
    """Per (idnum, year): the whole record with the latest ``received_at``, ties to the highest rec_no.

    A record may come without its last column, the free text."""
    columns = [c for c in study.RAW_COLUMNS if c in clean.columns]
    rest = [c for c in columns if c not in (ID, YEAR, "received_at", REC)]
    # Most establishments report once a year. Comparing records before they are dealt out would sort whole files and drop little.
    known = clean.where(F.col(ID).isNotNull() & F.col(YEAR).isNotNull()).repartition(ID, YEAR)
    best = known.groupBy(ID, YEAR).agg(
        F.max(F.struct("received_at", REC, *rest)).alias("b")
    )
    return best.select(*[F.col(f"b.{c}").alias(c) if c not in (ID, YEAR) else F.col(c) for c in columns])


def sample_of_latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis sample with one row per establishment and year, from its latest report; checkpointed."""
    ensure_checkpoint_dir(spark)
    # The sample goes through its records twice. Finding the latest ones costs most, so they are kept until the sample is written.
    latest = latest_report_per_establishment_year(spark, folder, text=False).persist(StorageLevel.DISK_ONLY)
    try:
        return panel.analysis_sample(latest, read_rules(spark, folder), scope="entity").checkpoint()
    finally:
        latest.unpersist()


def waves_of_sample_establishments(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_survey(spark, folder)
    ids = _sample(spark, folder).select(ID)
    return semi_join(raw, ids, [ID]).select(*study.RAW_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Consistency checks


def sector_switchers(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    rows = panel.harmonize_sectors(clean, read_rules(spark, folder))
    pairs = rows.where(F.col(ID).isNotNull() & F.col("sector").isNotNull()).select(ID, "sector").distinct()
    # At most one row per establishment and sector (14 sectors): a bounded list per establishment.
    out = pairs.groupBy(ID).agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("sector")).alias("sectors"))
    return out.where(F.col("n") >= 2).select(ID, F.col("n").cast("int").alias("n_sectors"), "sectors")


def founding_year_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    rows = _clean(spark, folder).where(F.col(ID).isNotNull() & F.col("fyear_c").isNotNull())
    per_value = rows.groupBy(ID, "fyear_c").agg(F.min(REC).alias("first_rec"))
    out = per_value.groupBy(ID).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fyear_c").alias("min_fyear"),
        F.max("fyear_c").alias("max_fyear"),
        F.min(F.struct("first_rec", "fyear_c")).getField("fyear_c").alias("first_fyear"),
    )
    return out.where(F.col("n") >= 2).select(
        ID, F.col("n").cast("int").alias("n_values"), "min_fyear", "max_fyear", "first_fyear"
    )


def council_status_consistency(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    rows = clean.where(
        F.col(ID).isNotNull() & F.col(YEAR).between(study.COUNCIL_FIRST_YEAR, study.COUNCIL_LAST_YEAR)
    ).select(ID, YEAR, code_indicator(F.col("wcounc_b"), study.COUNCIL_YES).alias("wcouncil"))
    reps = panel.council_reports(clean).select(F.col(ID).alias("__rid"), "fycoun", F.lit(True).alias("__has"))
    joined = rows.join(reps, rows[ID] == reps["__rid"], "left")
    implied = F.when(F.col("__has"), post_event_flag(F.col(YEAR), F.col("fycoun")))
    return joined.groupBy("wcouncil", implied.cast("int").alias("wcounc_b2")).agg(F.count(F.lit(1)).alias("rows"))


def unmapped_industry_codes(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    rules = read_rules(spark, folder).select(
        F.col("source_column"), F.col("code").cast("int").alias("code")
    ).distinct()
    codes = clean.select(ID, *study.INDUSTRY_COLUMNS).unpivot(
        [ID], study.INDUSTRY_COLUMNS, "source_column", "code"
    ).where(F.col("code").isNotNull())
    unmapped = codes.join(broadcast_if_small(rules), ["source_column", "code"], "left_anti")
    return unmapped.groupBy("source_column", F.col("code").cast("int").alias("code")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(ID).alias("establishments")
    )


def item_nonresponse_by_year(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_survey(spark, folder)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in study.CODED_COLUMNS:
        aggs += [F.count_if(F.col(c) == study.NO_ANSWER).alias(f"{c}__na"), F.count_if(F.col(c).isNull()).alias(f"{c}__nq")]
    wide = raw.groupBy(YEAR).agg(*aggs)
    stacked = wide.select(
        YEAR, "rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("variable"), F.col(f"{c}__na").alias("no_answer"), F.col(f"{c}__nq").alias("not_asked"))
            for c in study.CODED_COLUMNS
        ])).alias("s"),
    )
    return stacked.select(YEAR, "s.variable", "rows", "s.no_answer", "s.not_asked")


# ---------------------------------------------------------------------------------------------
# Sample description


def council_coverage_by_sector_year(spark: SparkSession, folder: str) -> DataFrame:
    out = _sample(spark, folder).groupBy("sector", YEAR).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("wcouncil") == 1).alias("council_rows")
    )
    return out.withColumn("council_share", F.col("council_rows") / F.col("rows"))


def pay_by_council_and_sector(spark: SparkSession, folder: str) -> DataFrame:
    return _sample(spark, folder).groupBy("sector", "wcouncil").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("average_pay_ln").alias("mean_ln_pay"),
        F.stddev_samp("average_pay_ln").alias("sd_ln_pay"),
        F.avg("average_pay").alias("mean_pay"),
    )


def sample_cells_by_sector_size(spark: SparkSession, folder: str) -> DataFrame:
    return _sample(spark, folder).groupBy("sector", "firmsize_f").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(ID).alias("establishments"),
        F.avg("emp").alias("mean_emp"),
    )


def status_changes(sample: DataFrame) -> DataFrame:
    """``(idnum, year, prev_year, change)`` wherever an establishment's council status differs from its sample year before."""
    status = sample.groupBy(ID, YEAR).agg(F.max("wcouncil").alias("status"))
    # One row per establishment-year: the per-establishment window is bounded by the year span.
    w = Window.partitionBy(ID).orderBy(YEAR)
    marked = status.select(ID, YEAR, "status", F.lag(YEAR).over(w).alias("prev_year"), F.lag("status").over(w).alias("prev"))
    changed = marked.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("status")))
    return changed.select(
        ID, YEAR, "prev_year", F.when(F.col("status") > F.col("prev"), F.lit("adopt")).otherwise(F.lit("drop")).alias("change")
    )


def council_adoption_events(spark: SparkSession, folder: str) -> DataFrame:
    return status_changes(_sample(spark, folder))


def sample_funnel(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_survey(spark, folder)
    rules = read_rules(spark, folder)
    clean = panel.clean_panel(raw)
    eligible = panel.eligible_records(clean, rules)
    complete = panel.complete_sample_rows(clean, rules)
    sample = panel.analysis_sample(raw, rules)

    def stage(pos, name, df):
        return df.agg(
            F.lit(pos).cast("int").alias("position"), F.lit(name).alias("stage"),
            F.count(F.lit(1)).alias("rows"), F.count_distinct(ID).alias("establishments"),
        )

    return stage(1, "raw", raw).unionByName(stage(2, "eligible", eligible)).unionByName(
        stage(3, "complete", complete)
    ).unionByName(stage(4, "sample", sample))


def pay_by_council_age(spark: SparkSession, folder: str) -> DataFrame:
    eligible = panel.eligible_panel(_clean(spark, folder), read_rules(spark, folder))
    return eligible.where(F.col("council_spell").isNotNull()).groupBy("council_spell").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(ID).alias("establishments"),
        F.avg("average_pay_ln").alias("mean_ln_pay"),
        F.avg("wcouncil").alias("council_share"),
    )


def pay_by_establishment_age(spark: SparkSession, folder: str) -> DataFrame:
    eligible = panel.eligible_panel(_clean(spark, folder), read_rules(spark, folder))
    band = (F.floor(F.col("estab_spell") / 10) * 10).cast("int")
    return eligible.where(F.col("estab_spell").isNotNull()).groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(ID).alias("establishments"),
        F.avg("average_pay_ln").alias("mean_ln_pay"),
    )


# ---------------------------------------------------------------------------------------------
# Fills and labels


def fill_sector_gaps(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    rows = panel.harmonize_sectors(clean, read_rules(spark, folder)).where(F.col(ID).isNotNull())
    rows = rows.select(REC, ID, YEAR, "sector")
    order = [F.col(YEAR).asc_nulls_last(), F.col(REC).asc()]
    filled = fill_gaps(rows, ["sector"], [ID], order, "downup", out_names=["sector_filled"])
    return filled.select(REC, ID, YEAR, "sector", "sector_filled")


def fill_founding_years(spark: SparkSession, folder: str) -> DataFrame:
    rows = _clean(spark, folder).where(F.col(ID).isNotNull()).select(REC, ID, YEAR, "fyear_c", "fycoun_c")
    order = [F.col(YEAR).asc_nulls_last(), F.col(REC).asc()]
    filled = fill_gaps(
        rows, ["fyear_c", "fycoun_c"], [ID], order, {"fyear_c": "down", "fycoun_c": "downup"},
        out_names=["fyear_down", "fycoun_both"],
    )
    return filled.select(REC, ID, YEAR, "fyear_down", "fycoun_both")


LABELLED = {"wcounc_b": "wcounc_label", "wagree_d": "wagree_label", "esitl_d": "esitl_label", "whire_b": "whire_label"}


def decode_value_labels(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_survey(spark, folder)
    labels = read_labels(spark, folder).select(
        "variable", F.col("code").cast("long").alias("code"), strip(F.col("label")).alias("label")
    ).dropDuplicates(["variable", "code"])
    labels = broadcast_if_small(labels.cache())
    out = raw.select(REC, *LABELLED)
    for col, name in LABELLED.items():
        side = labels.where(F.col("variable") == col).select(F.col("code").alias(f"__c_{col}"), F.col("label").alias(name))
        out = out.join(side, out[col].cast("long") == side[f"__c_{col}"], "left").drop(f"__c_{col}")
    return out.select(REC, *LABELLED.values())
