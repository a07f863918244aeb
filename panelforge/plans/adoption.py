"""What works councils go with: the sample by council status, pay around the adoption of a council, and
the council pay effect sector by sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge import study
from panelforge.operators.regression import clustered_errors
from panelforge.plans.models import FE_TERMS, checkpointed_sample, with_size_dummies
from panelforge.plans.reports import sample_of_latest_reports, status_changes

ID, YEAR = study.ENTITY, study.PERIOD
DESCRIBED = ["average_pay", "average_pay_ln", "wcouncil", "wagree", "profit", "emp", "empt", "empw"]


def describe(sample: DataFrame) -> DataFrame:
    """Mean, range and spread of each variable, for all rows and by council status.

    The spread is also split into that of the establishments' means (``sd_between``) and that around them
    (``sd_within``). A spread that needs two rows or establishments is NULL where there is one.
    """
    values = [F.col(v).cast("double").alias(v) for v in DESCRIBED]
    rows = sample.select(ID, *values, F.explode(F.array(F.lit("all"), F.col("wcouncil_f"))).alias("group"))
    overall = rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"), F.min(v).alias("min"), F.max(v).alias("max")).alias(v)
        for v in DESCRIBED
    ])
    means = rows.groupBy("group", ID).agg(*[
        F.struct(F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("squares")).alias(v) for v in DESCRIBED
    ])
    split = means.groupBy("group").agg(F.count(F.lit(1)).alias("establishments"), *[
        F.struct(F.stddev_samp(f"{v}.mean").alias("between"), F.sum(f"{v}.squares").alias("squares")).alias(f"{v}_split")
        for v in DESCRIBED
    ])
    one = [F.struct(F.lit(v).alias("variable"), F.col(v).alias("all"), F.col(f"{v}_split").alias("split")) for v in DESCRIBED]
    return overall.join(split, "group").select("group", "rows", "establishments", F.inline(F.array(*one))).select(
        "variable", "group", "rows", "establishments", "all.mean", "all.sd", F.col("split.between").alias("sd_between"),
        F.when(F.col("rows") > 1, F.sqrt(F.col("split.squares") / (F.col("rows") - 1))).alias("sd_within"), "all.min", "all.max",
    )


def sample_descriptives(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the analysis sample."""
    return describe(checkpointed_sample(spark, folder))


def first_adoptions(sample: DataFrame) -> DataFrame:
    """``(idnum, adopted, prev_year)``: when each establishment first took up a council, and its sample year before."""
    first = status_changes(sample).where("change = 'adopt'").groupBy(ID).agg(F.min(F.struct(YEAR, "prev_year")).alias("first"))
    return first.select(ID, F.col(f"first.{YEAR}").alias("adopted"), "first.prev_year")


def growth_around_adoption(sample: DataFrame) -> DataFrame:
    """Mean log pay of adopters, and its growth since the year before, by years since they adopted a council."""
    pay = sample.groupBy(ID, YEAR).agg(F.avg("average_pay_ln").alias("pay"))
    years = pay.join(first_adoptions(sample), ID)
    base = years.where(F.col(YEAR) == F.col("prev_year")).select(ID, F.col("pay").alias("base"))
    return years.join(base, ID).groupBy((F.col(YEAR) - F.col("adopted")).cast("int").alias("years_since_adoption")).agg(
        F.count(F.lit(1)).alias("establishments"), F.avg("pay").alias("mean_ln_pay"),
        F.avg(F.col("pay") - F.col("base")).alias("mean_growth"),
    )


def pay_growth_around_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Follow pay through the adoption of a council, over the analysis sample."""
    return growth_around_adoption(checkpointed_sample(spark, folder))


def matched_growth(sample: DataFrame) -> DataFrame:
    """Each adopter's pay growth over its adoption next to that of similar establishments without a council.

    ``sample`` has one row per establishment and year. Similar ones share the adopter's sector and size class in
    the year before. Their growth is averaged once per pair of years, sector and size class, so no adopter
    is paired with single establishments.
    """
    rows = sample.select(ID, YEAR, "sector", "firmsize", "wcouncil", F.col("average_pay_ln").alias("pay"))
    before = rows.select(ID, F.col(YEAR).alias("prev_year"), "sector", "firmsize", F.col("pay").alias("before"))
    after = rows.select(ID, YEAR, F.col("pay").alias("after"))
    growth = (F.col("after") - F.col("before")).alias("growth")
    first = first_adoptions(sample).withColumnRenamed("adopted", YEAR)
    adopters = first.join(before, [ID, "prev_year"]).join(after, [ID, YEAR])
    adopters = adopters.select(ID, YEAR, "prev_year", "sector", "firmsize", growth)
    # At most one row per pair of sample years, however many establishments there are.
    gaps = F.broadcast(first.select("prev_year", YEAR).distinct())
    cell = ["prev_year", YEAR, "sector", "firmsize"]
    # An establishment has one row a year, so all its years fit in one place and are paired there.
    never = rows.withColumn("ever", F.max("wcouncil").over(Window.partitionBy(ID))).where("ever = 0")
    pairs = never.withColumnsRenamed({YEAR: "prev_year", "pay": "before"}).join(after, ID).where(F.col("prev_year") < F.col(YEAR))
    others = pairs.join(gaps, ["prev_year", YEAR], "left_semi").select(*cell, growth)
    matches = others.groupBy(*cell).agg(F.count(F.lit(1)).alias("matches"), F.avg("growth").alias("match_growth"))
    return adopters.join(matches, cell, "left").select(
        ID, YEAR, "prev_year", "growth", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "match_growth",
        (F.col("growth") - F.col("match_growth")).alias("effect"),
    )


def matched_adoption_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare adopters with similar establishments, using the latest report of each establishment and year."""
    return matched_growth(sample_of_latest_reports(spark, folder))


def effect_by_sector(sample: DataFrame) -> DataFrame:
    """The council pay effect and its clustered error, from a fit of its own for each of the 14 sectors."""
    terms = [F.col(c).cast("double").alias(c) for c in FE_TERMS]
    df = with_size_dummies(sample).select("sector", ID, YEAR, "average_pay_ln", *terms)
    present = {r["sector"]: r for r in df.groupBy("sector").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ID).alias("n")).collect()}
    out = []
    for sector in study.SECTOR_LEVELS:
        if sector not in present:
            out.append((sector, 0, 0, None, None))
            continue
        found, _ = clustered_errors(df.where(F.col("sector") == sector).drop("sector"), "average_pay_ln", FE_TERMS, ID, YEAR)
        out.append((sector, present[sector]["rows"], present[sector]["n"], *found["wcouncil"]))
    return sample.sparkSession.createDataFrame(out, "sector string, rows long, establishments long, estimate double, std_error double")


def council_effect_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Is the council pay effect the same in all industries?"""
    return effect_by_sector(checkpointed_sample(spark, folder))
