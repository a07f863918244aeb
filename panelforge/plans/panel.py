"""The establishment-panel pipelines: spells, sector harmonisation, derived measures, the global time
index and the analysis sample.

Each function takes DataFrames and returns a DataFrame; nothing is collected. Survey-specific
choices (year windows, codes, levels) come from :mod:`panelforge.study`. Three rewrites keep the
plans small at scale; each gives the same rows as building the full grids and joining them:

* spells are computed from one report row per establishment and exploded once, instead of building
  a grid, joining the report onto it and filling it both ways;
* the age spell is joined to the council spell at one row per establishment, then exploded to the
  24 council years, instead of building the (much wider) age grid first;
* the global time index is the establishment's dense rank times the grid width plus the year offset,
  instead of numbering a materialised establishment-by-year grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge import study
from panelforge.functions.levels import label_codes, level_position, order_levels, with_levels
from panelforge.functions.measures import natural_log, ratio, rounded_share
from panelforge.functions.missing import null_when, sentinel_to_null
from panelforge.functions.recode import bin_right_closed, censor_year, code_indicator, post_event_flag, spell_length
from panelforge.operators.frame import complete_cases, require_columns
from panelforge.operators.keyed import first_per_key
from panelforge.operators.numbering import dense_rank_keys, global_row_number
from panelforge.operators.sectors import harmonize_codes

ID, YEAR, REC = study.ENTITY, study.PERIOD, study.RECORD

SAMPLE_LEVELS = {
    "sector": study.SECTOR_LEVELS,
    "wcouncil_f": list(study.COUNCIL_LABELS.values()),
    "wagree_f": list(study.AGREEMENT_LABELS.values()),
    "firmsize_f": list(study.SIZE_LABELS.values()),
}


def clean_panel(raw: DataFrame) -> DataFrame:
    """The raw delivery with the no-answer code turned into NULL everywhere (NaN as well, so that
    comparisons and NULL tests agree with complete-case filtering)."""
    return sentinel_to_null(raw, study.NO_ANSWER, nan_to_null=True)


# ---------------------------------------------------------------------------------------------
# Spells


def _first_reports(clean: DataFrame, value: str) -> DataFrame:
    """Per establishment, the first row in file order among rows with id, year and ``value`` known.

    In a panel with revisions merged in, inserted rows have no file position: they come after every
    delivered row, in revision order."""
    order = [REC] + (["rev_id"] if "rev_id" in clean.columns else [])
    rows = clean.select(*order, ID, YEAR, value).where(
        F.col(ID).isNotNull() & F.col(YEAR).isNotNull() & F.col(value).isNotNull()
    )
    return first_per_key(rows, [ID], order)


def council_first_reports(clean: DataFrame) -> DataFrame:
    """Per establishment, its first record in file order with a council founding year."""
    return _first_reports(clean, "fycoun_c")


def council_reports(clean: DataFrame) -> DataFrame:
    """One row per establishment with a council report: the censored founding year, and that year
    again as ``fycoun`` only when the report was made inside the council grid (else NULL)."""
    return censor_council_reports(council_first_reports(clean))


def censor_council_reports(rep: DataFrame) -> DataFrame:
    """Censor first council reports (``idnum, year, fycoun_c``) into the council grid."""
    c = censor_year(F.col("fycoun_c"), study.COUNCIL_FIRST_YEAR, study.COUNCIL_LAST_YEAR, study.COUNCIL_LONG_AGO)
    on_grid = F.col(YEAR).between(study.COUNCIL_FIRST_YEAR, study.COUNCIL_LAST_YEAR)
    return rep.select(ID, F.col(YEAR).alias("report_year"), c.alias("censored"), F.when(on_grid, c).alias("fycoun"))


def establishment_reports(clean: DataFrame) -> DataFrame:
    """One row per establishment with a founding-year report, with the age-grid bounds (lowest and
    highest reported founding year) attached as scalar subqueries."""
    rep = _first_reports(clean, "fyear_c")
    lo = rep.agg(F.min("fyear_c")).scalar()
    hi = rep.agg(F.max("fyear_c")).scalar()
    on_grid = F.col(YEAR).between(lo, hi)
    return rep.select(
        ID, F.col(YEAR).alias("report_year"), F.col("fyear_c"), lo.alias("lo"), hi.alias("hi"),
        F.when(on_grid, F.col("fyear_c")).alias("fyear"),
    )


def _council_columns(year, fycoun):
    return [
        (year - F.lit(study.COUNCIL_FIRST_YEAR - 1)).cast("int").alias("time"),
        fycoun.cast("int").alias("fycoun"),
        spell_length(year, fycoun).cast("int").alias("council_spell"),
        post_event_flag(year, fycoun).cast("int").alias("wcounc_b2"),
    ]


def council_spells(clean: DataFrame) -> DataFrame:
    """Council age and presence per reporting establishment and year of the 1998-2021 grid."""
    return council_spells_from_reports(council_first_reports(clean))


def council_spells_from_reports(first_reports: DataFrame) -> DataFrame:
    """The council grid from first council reports (``idnum, year, fycoun_c``)."""
    rep = censor_council_reports(first_reports)
    years = F.sequence(F.lit(study.COUNCIL_FIRST_YEAR), F.lit(study.COUNCIL_LAST_YEAR))
    grid = rep.select(ID, "fycoun", F.explode(years).alias(YEAR))
    return grid.select(ID, F.col(YEAR).cast("int").alias(YEAR), *_council_columns(F.col(YEAR), F.col("fycoun")))


def establishment_spells(clean: DataFrame) -> DataFrame:
    """Establishment age per reporting establishment over every year between the grid bounds."""
    from panelforge.operators.grid import rising_sequence

    rep = establishment_reports(clean)
    grid = rep.select(ID, "fyear", F.explode(rising_sequence(F.col("lo"), F.col("hi"))).alias(YEAR))
    return grid.select(
        ID, F.col(YEAR).cast("int").alias(YEAR), F.col("fyear").cast("int").alias("fyear"),
        spell_length(F.col(YEAR), F.col("fyear")).cast("int").alias("estab_spell"),
    )


def spell_reports(clean: DataFrame) -> DataFrame:
    """One row per establishment with a council report, with its establishment report (if any)."""
    council = council_reports(clean).select(ID, "fycoun")
    estab = establishment_reports(clean).select(ID, F.col("fyear").alias("fyear_grid"), "lo", "hi")
    return council.join(estab, ID, "left")


def _estab_columns(year, rep_fyear, lo, hi):
    fyear = F.when(year.between(lo, hi), rep_fyear)
    return [fyear.cast("int").alias("fyear"), spell_length(year, fyear).cast("int").alias("estab_spell")]


def spell_panel(clean: DataFrame) -> DataFrame:
    """Council and establishment spells side by side on the council grid (24 rows per reporting id)."""
    reps = spell_reports(clean)
    years = F.sequence(F.lit(study.COUNCIL_FIRST_YEAR), F.lit(study.COUNCIL_LAST_YEAR))
    grid = reps.select("*", F.explode(years).alias("__y"))
    y = F.col("__y").cast("int")
    return grid.select(
        ID, y.alias(YEAR),
        *_estab_columns(y, F.col("fyear_grid"), F.col("lo"), F.col("hi")),
        *_council_columns(y, F.col("fycoun")),
    )


# ---------------------------------------------------------------------------------------------
# Sectors and derived measures


def harmonize_sectors(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``sector`` from the ordered crosswalk rules over the three industry schemes."""
    return harmonize_codes(clean, rules, study.INDUSTRY_COLUMNS, out="sector")


def derived_measures(df: DataFrame) -> DataFrame:
    """Pay, treatments, profit, shares and size class for each record (no rows dropped)."""
    emp = F.col("empt_c")
    wsum = null_when(F.col("wsum_c"), F.col("wsum_c") <= 0)
    pay = ratio(wsum, emp)
    wcouncil = code_indicator(F.col("wcounc_b"), study.COUNCIL_YES)
    wagree = code_indicator(F.col("wagree_d"), study.AGREEMENT_SECTORAL)
    empt = rounded_share(F.col("emppt_c"), emp)
    firmsize = bin_right_closed(emp, study.SIZE_EDGES)
    return df.select(
        "*",
        emp.alias("emp"),
        wsum.alias("wsum"),
        pay.alias("average_pay"),
        natural_log(pay).alias("average_pay_ln"),
        wcouncil.alias("wcouncil"),
        wagree.alias("wagree"),
        label_codes(wcouncil, study.COUNCIL_LABELS).alias("wcouncil_f"),
        label_codes(wagree, study.AGREEMENT_LABELS).alias("wagree_f"),
        null_when(F.col("esitl_d"), F.col("esitl_d") == study.PROFIT_NOT_APPLICABLE).alias("profit"),
        null_when(empt, empt >= 1).alias("empt"),
        rounded_share(F.col("empw_c"), emp).alias("empw"),
        firmsize.cast("int").alias("firmsize"),
        label_codes(firmsize, study.SIZE_LABELS).alias("firmsize_f"),
        F.col("whire_b").alias("whire"),
        F.col("newf_b").alias("startup"),
        F.col("outf_b").alias("spinoff"),
    )


def eligible_records(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Records fit for analysis: sector, measures, at least five employees and known pay, council
    status, year and sector. Carries ``rec_no``; no spell columns."""
    rows = derived_measures(harmonize_sectors(clean, rules))
    rows = rows.withColumn("sector", order_levels(F.col("sector"), study.SECTOR_LEVELS))
    return rows.where(F.col("emp") >= study.MIN_EMPLOYEES).dropna(
        subset=["average_pay", "wcouncil", YEAR, "sector"]
    )


def eligible_panel(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Eligible records with the spell columns looked up at their establishment and year."""
    rows = eligible_records(clean, rules)
    reps = spell_reports(clean).withColumn("__has", F.lit(True)).withColumnRenamed(ID, "__sid")
    joined = rows.join(reps, rows[ID] == reps["__sid"], "left")
    y = F.col(YEAR)
    on_grid = F.col("__has") & y.between(study.COUNCIL_FIRST_YEAR, study.COUNCIL_LAST_YEAR)
    fycoun = F.when(on_grid, F.col("fycoun"))
    fyear = F.when(on_grid & y.between(F.col("lo"), F.col("hi")), F.col("fyear_grid"))
    out = joined.select(
        *[c for c in rows.columns if c not in ("fycoun",)],
        fycoun.cast("int").alias("__fycoun"),
        fyear.cast("int").alias("fyear"),
        spell_length(y, fycoun).cast("int").alias("council_spell"),
        spell_length(y, fyear).cast("int").alias("estab_spell"),
    ).withColumnRenamed("__fycoun", "fycoun")
    return out.select(*study.ELIGIBLE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Time index and the analysis sample


def _time_expr(rank, year, scope: str):
    width = study.INDEX_LAST_YEAR - study.INDEX_FIRST_YEAR + 1
    offset = year - F.lit(study.INDEX_FIRST_YEAR - 1)
    in_window = year.between(study.INDEX_FIRST_YEAR, study.INDEX_LAST_YEAR)
    if scope == "global":
        return F.when(in_window, (rank - 1) * F.lit(width) + offset).cast("long")
    if scope == "entity":
        return F.when(in_window, offset).cast("long")
    raise ValueError("scope must be 'global' or 'entity'")


def with_time_index(eligible: DataFrame, scope: str = "global") -> DataFrame:
    """Add ``time``: the record's position in the establishment-by-year grid 1995-2021.

    ``global`` numbers the grid across establishments in ascending id order (a NULL id last), so the
    rank counts every establishment of ``eligible``; ``entity`` counts years within one establishment.
    """
    if scope == "entity":
        return eligible.withColumn("time", _time_expr(None, F.col(YEAR), "entity"))
    ranks = dense_rank_keys(eligible, ID, "__rank").withColumnRenamed(ID, "__rid").hint("shuffle_hash")
    joined = eligible.join(ranks, eligible[ID].eqNullSafe(ranks["__rid"]), "left")
    return joined.withColumn("time", _time_expr(F.col("__rank"), F.col(YEAR), "global")).drop("__rid", "__rank")


def complete_sample_rows(clean: DataFrame, rules: DataFrame, scope: str = "global") -> DataFrame:
    """Eligible records with ``time``, projected to the 16 sample columns, with incomplete rows dropped."""
    return complete_from_eligible(eligible_records(clean, rules), scope)


def complete_from_eligible(eligible: DataFrame, scope: str = "global") -> DataFrame:
    indexed = with_time_index(eligible, scope)
    return complete_cases(indexed.select(*study.SAMPLE_COLUMNS))


def sample_from_eligible(eligible: DataFrame, scope: str = "global", keep: Sequence[str] = ()) -> DataFrame:
    """The analysis sample from eligible records (whose ids define the time-index ranks), after the columns to ``keep``.

    A row is complete when its 15 non-time columns are known and its year lies in the index window
    (the only way ``time`` can be missing). One aggregate per establishment therefore gives both the
    id set to rank and the number of complete rows, and a single join attaches the rank while
    keeping establishments with at least three complete rows.
    """
    rows = eligible.select(*keep, *[c for c in study.SAMPLE_COLUMNS if c != "time"])
    complete = F.col(YEAR).between(study.INDEX_FIRST_YEAR, study.INDEX_LAST_YEAR)
    for f in rows.schema.fields[len(keep):]:
        known = F.col(f.name).isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            known = known & ~F.isnan(F.col(f.name))
        complete = complete & known
    per_id = rows.groupBy(ID).agg(F.count_if(complete).alias("__n"))
    if scope == "global":
        per_id = global_row_number(per_id, [F.col(ID).asc_nulls_last()], "__rank")
        rank = F.col("__rank")
    else:
        rank = None
    # Hashed, the one row per establishment is all that a task holds: the records stream past and are never sorted.
    often = per_id.where(F.col("__n") >= study.MIN_OBSERVATIONS).drop("__n").hint("shuffle_hash")
    kept = rows.where(complete).join(often, ID)
    out = kept.withColumn("time", _time_expr(rank, F.col(YEAR), scope))
    return with_levels(out.select(*keep, *study.SAMPLE_COLUMNS), SAMPLE_LEVELS)


def analysis_sample(raw: DataFrame, rules: DataFrame, scope: str = "global", keep: Sequence[str] = ()) -> DataFrame:
    """Raw delivery to the 16-column analysis sample: complete establishment-years of establishments
    with at least three such rows, with factor level orders stored as column metadata. Raw columns to
    ``keep`` come first and need not be known."""
    require_columns(raw, study.REQUIRED_NUMERIC, numeric=True)
    # What eligible records need of the raw columns; the scan can apply these tests itself.
    possible = raw.where(
        (F.col("empt_c") >= study.MIN_EMPLOYEES) & (F.col("wsum_c") > 0) & F.col("wcounc_b").isNotNull() & F.col(YEAR).isNotNull()
    )
    return sample_from_eligible(eligible_records(clean_panel(possible), rules), scope, keep)


def sector_level(df: DataFrame) -> DataFrame:
    """Add ``sector_level``, the 1-based position in the sector level order (public first)."""
    return df.withColumn("sector_level", level_position(F.col("sector"), study.SECTOR_LEVELS))
