"""When establishments adopt a works council, what that does to pay, and what else explains the pay gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge import study
from panelforge.operators.decomposition import cross_products, gap_parts
from panelforge.operators.keyed import first_per_key
from panelforge.plans import panel
from panelforge.plans.models import checkpointed_sample
from panelforge.plans.reports import latest_report_per_establishment_year, sample_of_latest_reports
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_rules, read_survey

ID, YEAR = study.ENTITY, study.PERIOD


def group_time_effects(sample: DataFrame) -> DataFrame:
    """Pay growth since the year before adoption, for each year of adoption and calendar year, next to establishments that never adopt.

    ``sample`` has one row per establishment and year. An establishment adopts in its first year with a council,
    if it has an earlier year. Each effect is a difference of mean changes in log pay; errors take establishments as independent.
    """
    ensure_checkpoint_dir(sample.sparkSession)
    pay = sample.select(ID, YEAR, "wcouncil", F.col("average_pay_ln").alias("pay")).checkpoint()
    status = pay.groupBy(ID).agg(F.min(YEAR).alias("first"), F.min(F.when(F.col("wcouncil") == 1, F.col(YEAR))).alias("adopted"))
    adopters = status.where("adopted > first").select(ID, F.col("adopted").alias("adoption_year"))
    cohorts = adopters.select("adoption_year").distinct()  # a year each
    before = pay.select(ID, (F.col(YEAR) + 1).alias("adoption_year"), F.col("pay").alias("pay_before"))
    bases = before.join(adopters, [ID, "adoption_year"]).withColumn("adopter", F.lit(True)).unionByName(
        before.join(status.where("adopted IS NULL").select(ID), ID, "left_semi")
        .join(F.broadcast(cohorts), "adoption_year").withColumn("adopter", F.lit(False)).select(ID, "adoption_year", "pay_before", "adopter")
    )
    changes = pay.join(bases, ID).where(F.col(YEAR) != F.col("adoption_year") - 1)
    change = lambda adopter: F.when(F.col("adopter") == adopter, F.col("pay") - F.col("pay_before"))
    found = changes.groupBy("adoption_year", YEAR).agg(*[
        f(change(adopter)).alias(f"{name}_{side}")
        for adopter, side in ((True, "a"), (False, "c")) for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_pop))
    ])
    error = F.sqrt(F.col("var_a") / F.col("n_a") + F.col("var_c") / F.col("n_c"))
    return found.where("n_a > 0").select(
        "adoption_year", YEAR, F.col("n_a").alias("adopters"), F.col("n_c").alias("controls"),
        (F.col("mean_a") - F.col("mean_c")).alias("effect"), F.when((F.col("n_a") > 1) & (F.col("n_c") > 1), error).alias("std_error"),
    )


def group_time_adoption_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of adopting a works council on pay, from each establishment's latest report of a year."""
    return group_time_effects(sample_of_latest_reports(spark, folder))


def hazard_by_age(eligible: DataFrame, founded: DataFrame) -> DataFrame:
    """Of the establishments without a council so far, how many adopt one at each age, by size class, and how many are left without.

    ``eligible`` has one row per establishment and year, ``founded`` a founding year ``fyear_c`` per establishment. A year
    counts if the year before was observed as well, so that the year of adoption is certain.
    """
    years = Window.partitionBy(ID).orderBy(YEAR)
    so_far = years.rowsBetween(Window.unboundedPreceding, -1)
    rows = eligible.select(ID, YEAR, "wcouncil", "firmsize_f").withColumns({
        "previous": F.lag(YEAR).over(years), "had": F.max("wcouncil").over(so_far),
        "size": F.first("firmsize_f").over(years.rowsBetween(Window.unboundedPreceding, 0)),
    })
    at_risk = rows.where((F.col("previous") == F.col(YEAR) - 1) & (F.col("had") == 0)).join(founded.select(ID, "fyear_c"), ID)
    aged = at_risk.withColumn("age", (F.col(YEAR) - F.col("fyear_c") + 1).cast("int")).where("age >= 1")
    rates = aged.groupBy(F.col("size").alias("firmsize_f"), "age").agg(
        F.count(F.lit(1)).alias("at_risk"), F.sum("wcouncil").cast("long").alias("adoptions")
    ).withColumn("hazard", F.col("adoptions") / F.col("at_risk"))
    # One row per size class and age: the window is over a small table.
    younger = Window.partitionBy("firmsize_f").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return rates.withColumn("share_without", F.product(1 - F.col("hazard")).over(younger))


def adoption_hazard(spark: SparkSession, folder: str) -> DataFrame:
    """At what age establishments adopt a works council."""
    latest = panel.clean_panel(latest_report_per_establishment_year(spark, folder))
    survey = panel.clean_panel(read_survey(spark, folder)).select(study.RECORD, ID, YEAR, "fyear_c")
    founded = first_per_key(survey.where(F.col(YEAR).isNotNull() & F.col("fyear_c").isNotNull()), [ID], study.RECORD)
    return hazard_by_age(panel.eligible_records(latest, read_rules(spark, folder)), founded)


def decompose_pay_gap(sample: DataFrame) -> DataFrame:
    """``(year, part, log_points)``: each year's gap in log pay between establishments with and without a council, split by what they differ in."""
    numbers = ["wagree", "profit", "empt", "empw"]
    indicators = {"sector": ("sector", study.SECTOR_LEVELS), "firmsize": ("firmsize_f", list(study.SIZE_LABELS.values()))}
    columns, parts = ["one", "average_pay_ln", "wcouncil", *numbers], {n: [k] for k, n in enumerate(numbers, 3)}
    values = [F.lit(1.0).alias("one"), *[F.col(c).cast("double").alias(c) for c in columns[1:]]]
    for part, (column, levels) in indicators.items():
        parts[part] = range(len(columns), len(columns) + len(levels))
        columns += [f"{part}_{level}" for level in levels]
        values += [(F.col(column) == level).cast("double").alias(f"{part}_{level}") for level in levels]
    rows = []
    for year, sums in cross_products(sample.select(YEAR, *values), YEAR, columns).items():
        split = gap_parts(sums, columns.index("average_pay_ln"), columns.index("wcouncil"), parts) or {}
        rows += [(int(year), part, None if points is None else float(points)) for part, points in split.items()]
    return sample.sparkSession.createDataFrame(rows, "year int, part string, log_points double")


def pay_gap_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Split every year's council pay gap over the analysis sample."""
    return decompose_pay_gap(checkpointed_sample(spark, folder))
