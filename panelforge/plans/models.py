"""Pay models over the analysis sample: two-way fixed effects, the within-establishment council
effect, a random-intercept model (REML) and the paper's result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import study
from panelforge.operators.regression import clustered_errors, random_intercept_reml, two_way_fitted, within_two_way
from panelforge.plans import panel
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_rules, read_survey

ID, YEAR = study.ENTITY, study.PERIOD

FE_TERMS = ["wcouncil", "wagree", "empt", "empw", "firmsize_2", "firmsize_3", "firmsize_4"]


def checkpointed_sample(spark, folder):
    """The analysis sample, checkpointed once: every model makes several passes over it.

    No model uses the time index, so the sample is built with the per-establishment index: the same
    rows, without the global numbering pass over establishments."""
    ensure_checkpoint_dir(spark)
    sample = panel.analysis_sample(read_survey(spark, folder), read_rules(spark, folder), scope="entity")
    return sample.checkpoint(eager=True)


def with_size_dummies(df: DataFrame) -> DataFrame:
    return df.withColumns({f"firmsize_{k}": (F.col("firmsize") == k).cast("double") for k in (2, 3, 4)})


def two_way_fitted_pay(spark: SparkSession, folder: str) -> DataFrame:
    sample = checkpointed_sample(spark, folder).select(ID, YEAR, "average_pay_ln")
    return two_way_fitted(sample, "average_pay_ln", ID, YEAR).select(ID, YEAR, "average_pay_ln", "fitted")


def council_effect_table(sample: DataFrame) -> DataFrame:
    df = with_size_dummies(sample).select(
        ID, YEAR, "average_pay_ln", *[F.col(c).cast("double").alias(c) for c in FE_TERMS]
    )
    est, rows = within_two_way(df, "average_pay_ln", FE_TERMS, ID, YEAR)
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
                           T.StructField("rows", T.LongType())])
    # One row per model term: a fixed, small result.
    return sample.sparkSession.createDataFrame([(t, est[t], rows) for t in FE_TERMS], schema)


def council_pay_effect_fe(spark: SparkSession, folder: str) -> DataFrame:
    return council_effect_table(checkpointed_sample(spark, folder))


def pay_effect_standard_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How sure the council pay effect and its controls are: estimates with errors clustered by establishment."""
    terms = [F.col(c).cast("double").alias(c) for c in FE_TERMS]
    df = with_size_dummies(checkpointed_sample(spark, folder)).select(ID, YEAR, "average_pay_ln", *terms)
    found, establishments = clustered_errors(df, "average_pay_ln", FE_TERMS, ID, YEAR)
    rows = [(term, *found[term], establishments) for term in FE_TERMS]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, establishments long")


def mixed_model_table(sample: DataFrame) -> DataFrame:
    """REML random-intercept model with sector and year dummies (baselines: public, earliest year)."""
    present = sample.agg(F.collect_set("sector").alias("s"), F.collect_set(YEAR).alias("y")).first()
    sectors = [s for s in study.SECTOR_LEVELS if s in set(present["s"])]
    years = sorted(present["y"])
    base_sector = "public" if "public" in sectors else (sectors[0] if sectors else None)
    dummies = {f"sector_{s}": (F.col("sector") == s).cast("double") for s in sectors if s != base_sector}
    dummies.update({f"year_{y}": (F.col(YEAR) == y).cast("double") for y in years[1:]})
    fixed = ["intercept", "wcouncil", "wagree", "empt", "empw", "firmsize_2", "firmsize_3", "firmsize_4", *dummies]
    df = with_size_dummies(sample).withColumns({"intercept": F.lit(1.0), **dummies}).select(
        ID, F.col("average_pay_ln").alias("y"), *[F.col(c).cast("double").alias(c) for c in fixed]
    )
    est, sd_u, sd_e = random_intercept_reml(df, "y", fixed, ID)
    rows = [(t, est[t]) for t in fixed] + [("sigma_u", sd_u), ("sigma_e", sd_e)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType())])
    return sample.sparkSession.createDataFrame(rows, schema)


def random_intercept_pay_model(spark: SparkSession, folder: str) -> DataFrame:
    return mixed_model_table(checkpointed_sample(spark, folder))


def paper_model_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The paper's tables in long form: descriptive means by council status, the within-establishment
    council effect and the random-intercept model. Columns: table, term, group, estimate, rows."""
    sample = checkpointed_sample(spark, folder)
    described = ["average_pay", "average_pay_ln", "wagree", "emp", "empt", "empw"]
    desc = sample.groupBy("wcouncil_f").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in described]
    )
    desc_long = desc.select(
        F.lit("descriptives").alias("table"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("term"), F.col(c).cast("double").alias("estimate")) for c in described])).alias("s"),
        F.col("wcouncil_f").alias("group"), F.col("rows").cast("long").alias("rows"),
    ).select("table", "s.term", "group", "s.estimate", "rows")
    fe = council_effect_table(sample).select(
        F.lit("within_fe").alias("table"), "term", F.lit("all").alias("group"), "estimate", "rows"
    )
    n = sample.count()
    mixed = mixed_model_table(sample).select(
        F.lit("random_intercept").alias("table"), "term", F.lit("all").alias("group"), "estimate",
        F.lit(n).cast("long").alias("rows"),
    )
    return desc_long.unionByName(fe).unionByName(mixed)
