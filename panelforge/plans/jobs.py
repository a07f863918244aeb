"""Named jobs over a folder of survey tables. Each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a data team schedules: they read the delivered tables from ``folder``
(``survey_waves``, ``sector_rules``, ``value_labels``, ``wave_revisions`` as Parquet) and compose the
pipelines of :mod:`panelforge.plans.panel` and the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import study
from panelforge.functions.levels import label_codes, level_position
from panelforge.functions.measures import natural_log, ratio, rounded_share
from panelforge.functions.missing import null_when
from panelforge.functions.recode import bin_right_closed, censor_year, code_indicator, spell_length
from panelforge.operators.keyed import first_per_key, group_count, keys_with_min_count, lowest_per_key
from panelforge.operators.profile import missing_profile as profile_missing
from panelforge.functions.missing import sentinel_to_null
from panelforge.plans import panel
from panelforge.sources.tables import read_rules, read_survey

ID, YEAR, REC = study.ENTITY, study.PERIOD, study.RECORD


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return panel.clean_panel(read_survey(spark, folder))


# ---------------------------------------------------------------------------------------------
# Pipelines


def analysis_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-column analysis sample with the global time index."""
    return panel.analysis_sample(read_survey(spark, folder), read_rules(spark, folder), scope="global")


def analysis_sample_entity_time(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis sample with time counted per establishment (year - 1994)."""
    return panel.analysis_sample(read_survey(spark, folder), read_rules(spark, folder), scope="entity")


def council_spells(spark: SparkSession, folder: str) -> DataFrame:
    return panel.council_spells(_clean(spark, folder))


def establishment_spells(spark: SparkSession, folder: str) -> DataFrame:
    return panel.establishment_spells(_clean(spark, folder))


def spell_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.spell_panel(_clean(spark, folder))


def harmonize_sectors(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    out = panel.harmonize_sectors(clean, read_rules(spark, folder))
    return out.select(REC, ID, YEAR, *study.INDUSTRY_COLUMNS, "sector")


def eligible_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.eligible_panel(_clean(spark, folder), read_rules(spark, folder))


def panel_time_index(spark: SparkSession, folder: str) -> DataFrame:
    eligible = panel.eligible_records(_clean(spark, folder), read_rules(spark, folder))
    return panel.with_time_index(eligible.select(REC, ID, YEAR), "global")


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing counts of the eleven profiled columns, most missing first."""
    return profile_missing(_clean(spark, folder), study.PROFILED_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Single-step recodes over every record


def censor_council_years(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder).where(F.col("fycoun_c").isNotNull())
    c = censor_year(F.col("fycoun_c"), study.COUNCIL_FIRST_YEAR, study.COUNCIL_LAST_YEAR, study.COUNCIL_LONG_AGO)
    return clean.select(REC, "fycoun_c", c.cast("int").alias("fycoun"))


def establishment_age_at_survey(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    y, f = F.col(YEAR), F.col("fyear_c")
    return clean.select(
        REC, YEAR, "fyear_c", spell_length(y, f).cast("int").alias("age"), (y >= f).cast("int").alias("founded")
    )


def treatment_indicators(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    wc = code_indicator(F.col("wcounc_b"), study.COUNCIL_YES)
    wa = code_indicator(F.col("wagree_d"), study.AGREEMENT_SECTORAL)
    return clean.select(
        REC, wc.alias("wcouncil"), wa.alias("wagree"),
        label_codes(wc, study.COUNCIL_LABELS).alias("wcouncil_f"),
        label_codes(wa, study.AGREEMENT_LABELS).alias("wagree_f"),
    )


def pay_measures(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    wsum = null_when(F.col("wsum_c"), F.col("wsum_c") <= 0)
    pay = ratio(wsum, F.col("empt_c"))
    return clean.select(REC, wsum.alias("wsum"), pay.alias("average_pay"), natural_log(pay).alias("average_pay_ln"))


def workforce_shares(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    empt = rounded_share(F.col("emppt_c"), F.col("empt_c"))
    return clean.select(
        REC, null_when(empt, empt >= 1).alias("empt"), rounded_share(F.col("empw_c"), F.col("empt_c")).alias("empw")
    )


def firm_size_classes(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    size = bin_right_closed(F.col("empt_c"), study.SIZE_EDGES)
    return clean.select(
        REC, F.col("empt_c").alias("emp"), size.cast("int").alias("firmsize"),
        label_codes(size, study.SIZE_LABELS).alias("firmsize_f"),
    )


def profit_levels(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    known = F.col("esitl_d").isin(list(study.PROFIT_LABELS))
    profit = F.when(known, F.col("esitl_d"))
    label = label_codes(profit, study.PROFIT_LABELS)
    return clean.select(
        REC, profit.cast("int").alias("profit"), label.alias("profit_f"),
        level_position(label, list(study.PROFIT_LABELS.values())).alias("profit_level"),
    )


def sector_levels(spark: SparkSession, folder: str) -> DataFrame:
    sectors = harmonize_sectors(spark, folder)
    pos = level_position(F.col("sector"), study.SECTOR_LEVELS)
    return sectors.select(REC, F.when(pos.isNotNull(), F.col("sector")).alias("sector"), pos.alias("sector_level"))


# ---------------------------------------------------------------------------------------------
# Keyed picks and counts


def first_report_per_establishment(spark: SparkSession, folder: str) -> DataFrame:
    records = sentinel_to_null(read_survey(spark, folder), study.NO_ANSWER)
    return first_per_key(lowest_per_key(records, [ID], REC), [ID], REC).select(*study.RAW_COLUMNS)


def council_year_levels(spark: SparkSession, folder: str) -> DataFrame:
    from panelforge.operators.keyed import distinct_levels

    reps = panel.council_reports(_clean(spark, folder)).select(F.col("censored").cast("int").alias("fycoun"))
    return distinct_levels(reps, "fycoun")


def founding_year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    rows = _clean(spark, folder).select(REC, ID, YEAR, "fyear_c").where(
        F.col(ID).isNotNull() & F.col(YEAR).isNotNull() & F.col("fyear_c").isNotNull()
    )
    reps = first_per_key(rows, [ID], REC)
    return reps.agg(
        F.min("fyear_c").cast("int").alias("lo"), F.max("fyear_c").cast("int").alias("hi"),
        F.count(F.lit(1)).alias("reports"),
    )


def records_per_establishment(spark: SparkSession, folder: str) -> DataFrame:
    from panelforge.operators.numbering import global_row_number

    counts = group_count(read_survey(spark, folder).where(F.col(ID).isNotNull()), [ID])
    numbered = global_row_number(counts, [F.col("n").desc(), F.col(ID).asc()], "position")
    return numbered.select("position", ID, "n")


def establishments_with_min_records(spark: SparkSession, folder: str) -> DataFrame:
    return keys_with_min_count(read_survey(spark, folder), [ID], study.MIN_OBSERVATIONS)


def record_number_within_establishment(spark: SparkSession, folder: str) -> DataFrame:
    from panelforge.operators.numbering import group_row_number

    rows = read_survey(spark, folder).select(REC, ID, YEAR).where(F.col(ID).isNotNull())
    return group_row_number(rows, [ID], [F.col(YEAR).asc_nulls_last(), F.col(REC).asc()], "seq").select(
        REC, ID, YEAR, "seq"
    )


def global_record_number(spark: SparkSession, folder: str) -> DataFrame:
    from panelforge.operators.numbering import global_row_number

    rows = read_survey(spark, folder).select(REC, ID, YEAR)
    order = [F.col(ID).asc_nulls_last(), F.col(YEAR).asc_nulls_last(), F.col(REC).asc()]
    return global_row_number(rows, order, "row_number").select(REC, ID, YEAR, "row_number")


def preview_industry_codes(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import Window

    top = _clean(spark, folder).select(REC, ID, "brval_b", *study.INDUSTRY_COLUMNS).orderBy(REC).limit(100)
    # At most 100 rows: numbering them in one task is bounded.
    w = Window.orderBy(F.col(REC).asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), ID, "brval_b", *study.INDUSTRY_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Ingest and sinks


def ingest_survey_file(spark: SparkSession, folder: str) -> DataFrame:
    """Check the delivery's schema, turn -9 into NULL everywhere and store it as the cleaned table."""
    from panelforge.session import table_folder
    from panelforge.sources.tables import cast_to_raw_schema

    raw = read_survey(spark, folder)
    cleaned = sentinel_to_null(cast_to_raw_schema(raw), study.NO_ANSWER)
    path = table_folder(spark, "clean-panel", folder)
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_sample_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the analysis sample as CSV with a header and NA for missing values; read it back."""
    from panelforge.session import table_folder
    from panelforge.sources.sinks import read_csv, write_csv

    sample = analysis_sample(spark, folder)
    path = table_folder(spark, "sample-csv", folder)
    write_csv(sample, path)
    return read_csv(spark, path, sample.schema)


def write_sample_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Save the analysis sample as a Parquet snapshot with its level orders; read it back."""
    from panelforge.session import table_folder
    from panelforge.sources.sinks import read_snapshot, write_snapshot

    path = table_folder(spark, "sample-snapshot", folder)
    write_snapshot(analysis_sample(spark, folder), path)
    return read_snapshot(spark, path)


STATA_COLUMNS = ["rec_no", "idnum", "year"] + study.CODED_COLUMNS


def ingest_stata(spark: SparkSession, path: str, rows_per_split: int = 1 << 20) -> DataFrame:
    """Read survey deliveries stored as Stata files: the record number, keys and 18 coded columns,
    typed as in the Parquet delivery, with -9 and every Stata missing code as NULL."""
    from panelforge.sources.stata import read_stata
    from panelforge.sources.tables import cast_to_raw_schema

    raw = read_stata(spark, path, columns=STATA_COLUMNS, rows_per_split=rows_per_split)
    return sentinel_to_null(cast_to_raw_schema(raw.select(*STATA_COLUMNS)), study.NO_ANSWER)
