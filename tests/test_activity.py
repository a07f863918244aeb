"""Sectors suggested by activity texts."""

import unicodedata

from pyspark.sql import functions as F

from oracle import data_dir
from panelforge import study
from panelforge.operators.textclass import classify, distinct_words
from panelforge.plans.activity import suggest_sectors
from panelforge.sources.tables import read_rules, read_survey


def test_hidden_codes_are_found_again(spark):
    folder = data_dir("sf0.1")
    survey, rules = read_survey(spark, folder), read_rules(spark, folder)
    hide = F.pmod(F.xxhash64("rec_no"), F.lit(10)) == 0
    hidden = survey.withColumns({c: F.when(~hide, F.col(c)) for c in study.INDUSTRY_COLUMNS})
    truth = suggest_sectors(survey, rules).where(hide & F.col("sector").isNotNull()).select("rec_no", F.col("sector").alias("truth"))
    got = suggest_sectors(hidden, rules).join(truth, "rec_no").agg(
        F.count("*").alias("n"), F.avg((F.col("suggested_sector") == F.col("truth")).cast("int")).alias("right"), F.count("sector").alias("coded")
    ).first()
    assert got["n"] > 5000 and got["coded"] == 0 and got["right"] > 0.9


def test_equal_words_get_the_same_sector(spark):
    rows = [("Bäckerei  Nord", "food"), ("bäckerei", "food"), ("taxi", "transport"), ("Taxi nord", "transport"), ("taxi", None)]
    rows += [(unicodedata.normalize("NFD", "BÄCKEREI"), None), ("unheard", None), ("long " * 5000 + "taxi", None), ("nord", None)]
    df = spark.createDataFrame(rows, "text string, kind string").withColumn("words", F.array_sort(distinct_words(F.col("text"))))
    found = {tuple(r["words"]): r["guess"] for r in classify(df, "words", "kind", "guess").collect()}
    assert found[("bäckerei",)] == "food" and found[("taxi",)] == "transport" and found[("long", "taxi")] == "transport"
    assert found[("unheard",)] is None and found[("nord",)] == "food" and len(found) == 7
    assert {r["guess"] for r in classify(df.withColumn("kind", F.lit(None).cast("string")), "words", "kind", "guess").collect()} == {None}


def test_copies_count_once(spark):
    folder = data_dir("sf0.001")
    survey, rules = read_survey(spark, folder), read_rules(spark, folder)
    once = suggest_sectors(survey, rules).collect()
    assert sorted(once, key=str) == sorted(suggest_sectors(survey.union(survey).repartition(3), rules).collect(), key=str)
    with_text = survey.where(F.col("activity_txt").rlike("[a-zA-Z]")).select("rec_no").distinct().count()
    assert len(once) == len({r["rec_no"] for r in once}) >= with_text > 0
