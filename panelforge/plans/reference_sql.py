"""Reference SQL (DuckDB dialect) stating what the jobs return, written the long way round.

These queries build the full grids, join reports onto them and fill them, number materialised grids
and so on, so comparing a job with its reference checks the shortcuts the jobs take. Tables are
referred to by name: ``survey_waves``, ``sector_rules``, ``value_labels``, ``wave_revisions``.
"""

from __future__ import annotations

from panelforge import study

_NUM = ["rec_no", "idnum", "year"] + study.CODED_COLUMNS


def _clean_cte(source: str = "survey_waves", extra: str = "") -> str:
    cols = []
    for c in study.RAW_COLUMNS:
        if c == "received_at":
            cols.append("received_at")
        elif c == "activity_txt":
            cols.append("CASE WHEN activity_txt = '-9' THEN NULL ELSE activity_txt END AS activity_txt")
        elif c == "wsum_c":
            cols.append("CASE WHEN wsum_c = -9 OR isnan(wsum_c) THEN NULL ELSE wsum_c END AS wsum_c")
        else:
            cols.append(f"CASE WHEN {c} = -9 THEN NULL ELSE {c} END AS {c}")
    return f"clean AS (SELECT {', '.join(cols)}{extra} FROM {source})"


CLEAN = _clean_cte()


def r3(x: str) -> str:
    """R-style rounding to three places (nearer neighbour, ties to even)."""
    lo = f"(floor(({x}) * 1000) / 1000)"
    hi = f"(ceil(({x}) * 1000) / 1000)"
    return (
        f"CASE WHEN ({x}) IS NULL THEN NULL "
        f"WHEN ({x}) - {lo} < {hi} - ({x}) THEN {lo} "
        f"WHEN {hi} - ({x}) < ({x}) - {lo} THEN {hi} "
        f"WHEN CAST(floor(({x}) * 1000) AS BIGINT) % 2 = 0 THEN {lo} ELSE {hi} END"
    )


SECTOR = """sect AS (
  SELECT c.*, (SELECT arg_min(r.sector, r.priority) FROM sector_rules r
               WHERE (r.source_column = 'br93_d' AND r.code = c.br93_d)
                  OR (r.source_column = 'br00_d' AND r.code = c.br00_d)
                  OR (r.source_column = 'br09_d' AND r.code = c.br09_d)) AS sector
  FROM clean c)"""

_PAY = "CASE WHEN empt_c = 0 THEN NULL ELSE (CASE WHEN wsum_c <= 0 THEN NULL ELSE wsum_c END) / empt_c END"
_EMPT = r3("CASE WHEN empt_c = 0 THEN NULL ELSE emppt_c / empt_c END")
_EMPW = r3("CASE WHEN empt_c = 0 THEN NULL ELSE empw_c / empt_c END")

DERIVED = f"""derived AS (
  SELECT rec_no, idnum, year, sector, empt_c AS emp, CAST({_PAY} AS DOUBLE) AS average_pay,
         CASE WHEN wcounc_b IS NULL THEN NULL WHEN wcounc_b = 2 THEN 1 ELSE 0 END AS wcouncil,
         CASE WHEN wagree_d IS NULL THEN NULL WHEN wagree_d = 2 THEN 1 ELSE 0 END AS wagree,
         CASE WHEN esitl_d = 6 THEN NULL ELSE esitl_d END AS profit,
         {_EMPT} AS empt0, {_EMPW} AS empw,
         whire_b AS whire, newf_b AS startup, outf_b AS spinoff
  FROM sect)"""

ELIGIBLE_CORE = """elig AS (
  SELECT rec_no, idnum, year, sector, emp, average_pay, ln(average_pay) AS average_pay_ln, wcouncil, wagree,
         CASE wcouncil WHEN 0 THEN 'NoWC' WHEN 1 THEN 'WC' END AS wcouncil_f,
         CASE wagree WHEN 0 THEN 'NoSA' WHEN 1 THEN 'SA' END AS wagree_f,
         whire, profit, startup, spinoff,
         CASE WHEN empt0 >= 1 THEN NULL ELSE empt0 END AS empt, empw,
         CASE WHEN emp <= 10 THEN 1 WHEN emp <= 50 THEN 2 WHEN emp <= 250 THEN 3 WHEN emp > 250 THEN 4 END AS firmsize
  FROM derived
  WHERE emp >= 5 AND average_pay IS NOT NULL AND wcouncil IS NOT NULL AND year IS NOT NULL AND sector IS NOT NULL)"""

# The global time index the long way: distinct ids x 1995..2021, numbered in grid order, joined back.
TIME_INDEX = """ids AS (SELECT DISTINCT idnum FROM elig),
grid AS (SELECT idnum, y AS year FROM ids, range(1995, 2022) t(y)),
numbered AS (SELECT idnum, year, row_number() OVER (ORDER BY idnum NULLS LAST, year) AS time FROM grid),
indexed AS (SELECT e.*, n.time FROM elig e LEFT JOIN numbered n
            ON e.idnum IS NOT DISTINCT FROM n.idnum AND e.year = n.year)"""

_SAMPLE_COLS = ", ".join(study.SAMPLE_COLUMNS)

SAMPLE_BODY = f"""complete AS (
  SELECT idnum, year, CAST(time AS BIGINT) AS time, average_pay, average_pay_ln, wcouncil, wcouncil_f, wagree,
         wagree_f, sector, profit, emp, empt, empw, firmsize,
         CASE firmsize WHEN 1 THEN 'less10' WHEN 2 THEN 'less50' WHEN 3 THEN 'less250' WHEN 4 THEN 'more250' END AS firmsize_f
  FROM indexed),
nonnull AS (SELECT * FROM complete WHERE {' AND '.join(f'{c} IS NOT NULL' for c in study.SAMPLE_COLUMNS)}
            AND NOT isnan(average_pay) AND NOT isnan(average_pay_ln) AND NOT isnan(empt) AND NOT isnan(empw)),
keep AS (SELECT idnum FROM nonnull GROUP BY idnum HAVING count(*) >= 3),
sample AS (SELECT {_SAMPLE_COLS} FROM nonnull WHERE idnum IN (SELECT idnum FROM keep))"""

ANALYSIS_SAMPLE = f"WITH {CLEAN}, {SECTOR}, {DERIVED}, {ELIGIBLE_CORE}, {TIME_INDEX}, {SAMPLE_BODY} SELECT * FROM sample"

ANALYSIS_SAMPLE_ENTITY_TIME = ANALYSIS_SAMPLE.replace(
    "numbered AS (SELECT idnum, year, row_number() OVER (ORDER BY idnum NULLS LAST, year) AS time FROM grid)",
    "numbered AS (SELECT idnum, year, row_number() OVER (PARTITION BY idnum ORDER BY year) AS time FROM grid)",
)

PANEL_TIME_INDEX = f"WITH {CLEAN}, {SECTOR}, {DERIVED}, {ELIGIBLE_CORE}, {TIME_INDEX} SELECT rec_no, idnum, year, CAST(time AS BIGINT) AS time FROM indexed"

HARMONIZE_SECTORS = f"WITH {CLEAN}, {SECTOR} SELECT rec_no, idnum, year, br93_d, br00_d, br09_d, sector FROM sect"

# Council spells the long way: first valid report, censored, a 24-year grid, join on the report
# year, fill down and up within the id, then the spell arithmetic.
COUNCIL_BODY = """fw0 AS (
  SELECT idnum, year, fycoun_c FROM (
    SELECT idnum, year, fycoun_c, row_number() OVER (PARTITION BY idnum ORDER BY rec_no) AS rn
    FROM clean WHERE idnum IS NOT NULL AND year IS NOT NULL AND fycoun_c IS NOT NULL) WHERE rn = 1),
fw AS (SELECT idnum, year, CASE WHEN fycoun_c <= 1998 THEN 1998 WHEN fycoun_c = 9999 THEN 1998
                                 WHEN fycoun_c <= 2021 THEN fycoun_c END AS fycoun FROM fw0),
cgrid AS (SELECT idnum, y AS year, y - 1997 AS time FROM (SELECT DISTINCT idnum FROM fw), range(1998, 2022) t(y)),
cjoin AS (SELECT g.idnum, g.year, g.time, f.fycoun, (f.idnum IS NOT NULL) AS hit
          FROM cgrid g LEFT JOIN fw f ON g.idnum = f.idnum AND g.year = f.year),
cfill AS (SELECT idnum, year, time,
                 coalesce(last_value(CASE WHEN hit THEN fycoun END IGNORE NULLS) OVER (PARTITION BY idnum ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                          first_value(CASE WHEN hit THEN fycoun END IGNORE NULLS) OVER (PARTITION BY idnum ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS fycoun
          FROM cjoin),
council AS (SELECT idnum, CAST(year AS INTEGER) AS year, CAST(time AS INTEGER) AS time, CAST(fycoun AS INTEGER) AS fycoun,
                   CAST(CASE WHEN year >= fycoun THEN year - fycoun + 1 WHEN year < fycoun THEN 0 END AS INTEGER) AS council_spell,
                   CAST(CASE WHEN year >= fycoun THEN 1 WHEN year < fycoun THEN 0 END AS INTEGER) AS wcounc_b2
            FROM cfill)"""

COUNCIL_SPELLS = f"WITH {CLEAN}, {COUNCIL_BODY} SELECT * FROM council"

ESTAB_BODY = """fe AS (
  SELECT idnum, year, fyear_c FROM (
    SELECT idnum, year, fyear_c, row_number() OVER (PARTITION BY idnum ORDER BY rec_no) AS rn
    FROM clean WHERE idnum IS NOT NULL AND year IS NOT NULL AND fyear_c IS NOT NULL) WHERE rn = 1),
bounds AS (SELECT min(fyear_c) AS lo, max(fyear_c) AS hi FROM fe),
egrid AS (SELECT idnum, y AS year FROM (SELECT DISTINCT idnum FROM fe), bounds, range(bounds.lo, bounds.hi + 1) t(y)),
ejoin AS (SELECT g.idnum, g.year, f.fyear_c FROM egrid g LEFT JOIN fe f ON g.idnum = f.idnum AND g.year = f.year),
efill AS (SELECT idnum, year,
                 coalesce(last_value(fyear_c IGNORE NULLS) OVER (PARTITION BY idnum ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                          first_value(fyear_c IGNORE NULLS) OVER (PARTITION BY idnum ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS fyear
          FROM ejoin),
estab AS (SELECT idnum, CAST(year AS INTEGER) AS year, CAST(fyear AS INTEGER) AS fyear,
                 CAST(CASE WHEN year >= fyear THEN year - fyear + 1 WHEN year < fyear THEN 0 END AS INTEGER) AS estab_spell
          FROM efill)"""

ESTABLISHMENT_SPELLS = f"WITH {CLEAN}, {ESTAB_BODY} SELECT * FROM estab"

SPELL_BODY = """spells AS (SELECT c.idnum, c.year, e.fyear, e.estab_spell, c.time, c.fycoun, c.council_spell, c.wcounc_b2
                   FROM estab e RIGHT JOIN council c ON e.idnum = c.idnum AND e.year = c.year)"""

SPELL_PANEL = f"WITH {CLEAN}, {COUNCIL_BODY}, {ESTAB_BODY}, {SPELL_BODY} SELECT * FROM spells"

ELIGIBLE_PANEL = f"""WITH {CLEAN}, {SECTOR}, {DERIVED}, {ELIGIBLE_CORE}, {COUNCIL_BODY}, {ESTAB_BODY}, {SPELL_BODY}
SELECT e.rec_no, e.idnum, e.year, s.fycoun, s.fyear, s.council_spell, s.estab_spell, e.wcouncil, e.sector, e.emp,
       e.average_pay, e.average_pay_ln, e.wagree, e.wcouncil_f, e.wagree_f, e.whire, e.profit, e.startup, e.spinoff,
       e.empt, e.empw, e.firmsize,
       CASE e.firmsize WHEN 1 THEN 'less10' WHEN 2 THEN 'less50' WHEN 3 THEN 'less250' WHEN 4 THEN 'more250' END AS firmsize_f
FROM elig e LEFT JOIN spells s ON e.idnum = s.idnum AND e.year = s.year"""

MISSING_PROFILE = f"""WITH {CLEAN}, counts AS (
  SELECT * FROM (SELECT {', '.join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in study.PROFILED_COLUMNS)},
                 count(*) AS total FROM clean)
  UNPIVOT (missing FOR variable IN ({', '.join(study.PROFILED_COLUMNS)}))),
ordered AS (SELECT variable, missing, total,
            list_position([{', '.join(repr(c) for c in study.PROFILED_COLUMNS)}], variable) AS listed FROM counts)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, listed) AS INTEGER) AS position, variable,
       CAST(missing AS BIGINT) AS missing, CAST(round_even(100.0 * missing / total, 0) AS DOUBLE) AS pct
FROM ordered"""


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


_CC = _with(CLEAN)
_RAW_COLS = ", ".join(study.RAW_COLUMNS)

INGEST_SURVEY_FILE = _CC + f"SELECT {_RAW_COLS} FROM clean"

CENSOR_COUNCIL_YEARS = _CC + """SELECT rec_no, fycoun_c,
  CAST(CASE WHEN fycoun_c <= 1998 THEN 1998 WHEN fycoun_c = 9999 THEN 1998 WHEN fycoun_c <= 2021 THEN fycoun_c END AS INTEGER) AS fycoun
FROM clean WHERE fycoun_c IS NOT NULL"""

ESTABLISHMENT_AGE_AT_SURVEY = _CC + """SELECT rec_no, year, fyear_c,
  CAST(CASE WHEN year >= fyear_c THEN year - fyear_c + 1 WHEN year < fyear_c THEN 0 END AS INTEGER) AS age,
  CAST(CASE WHEN year >= fyear_c THEN 1 WHEN year < fyear_c THEN 0 END AS INTEGER) AS founded
FROM clean"""

TREATMENT_INDICATORS = _CC + """SELECT rec_no,
  CASE WHEN wcounc_b IS NULL THEN NULL WHEN wcounc_b = 2 THEN 1 ELSE 0 END AS wcouncil,
  CASE WHEN wagree_d IS NULL THEN NULL WHEN wagree_d = 2 THEN 1 ELSE 0 END AS wagree,
  CASE WHEN wcounc_b IS NULL THEN NULL WHEN wcounc_b = 2 THEN 'WC' ELSE 'NoWC' END AS wcouncil_f,
  CASE WHEN wagree_d IS NULL THEN NULL WHEN wagree_d = 2 THEN 'SA' ELSE 'NoSA' END AS wagree_f
FROM clean"""

PAY_MEASURES = _CC + f"""SELECT rec_no, CASE WHEN wsum_c <= 0 THEN NULL ELSE wsum_c END AS wsum,
  CAST({_PAY} AS DOUBLE) AS average_pay,
  CASE WHEN {_PAY} > 0 THEN ln({_PAY}) END AS average_pay_ln
FROM clean"""

WORKFORCE_SHARES = _CC + f"""SELECT rec_no, CASE WHEN {_EMPT} >= 1 THEN NULL ELSE {_EMPT} END AS empt, {_EMPW} AS empw FROM clean"""

FIRM_SIZE_CLASSES = _CC + """SELECT rec_no, empt_c AS emp,
  CASE WHEN empt_c <= 10 THEN 1 WHEN empt_c <= 50 THEN 2 WHEN empt_c <= 250 THEN 3 WHEN empt_c > 250 THEN 4 END AS firmsize,
  CASE WHEN empt_c <= 10 THEN 'less10' WHEN empt_c <= 50 THEN 'less50' WHEN empt_c <= 250 THEN 'less250' WHEN empt_c > 250 THEN 'more250' END AS firmsize_f
FROM clean"""

PROFIT_LEVELS = _CC + """SELECT rec_no, CASE WHEN esitl_d BETWEEN 1 AND 5 THEN esitl_d END AS profit,
  CASE esitl_d WHEN 5 THEN 'unsatisfactory' WHEN 4 THEN 'sufficient' WHEN 3 THEN 'satisfactory' WHEN 2 THEN 'good' WHEN 1 THEN 'very good' END AS profit_f,
  CASE WHEN esitl_d BETWEEN 1 AND 5 THEN 6 - esitl_d END AS profit_level
FROM clean"""

_LEVEL_LIST = "[" + ", ".join(repr(s) for s in study.SECTOR_LEVELS) + "]"

SECTOR_LEVELS = _with(CLEAN, SECTOR) + f"""SELECT rec_no,
  CASE WHEN list_position({_LEVEL_LIST}, sector) IS NOT NULL THEN sector END AS sector,
  CAST(list_position({_LEVEL_LIST}, sector) AS INTEGER) AS sector_level
FROM sect"""

FIRST_REPORT_PER_ESTABLISHMENT = _CC + f"""SELECT {_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY idnum ORDER BY rec_no) AS rn FROM clean WHERE idnum IS NOT NULL) WHERE rn = 1"""

COUNCIL_YEAR_LEVELS = _with(CLEAN, COUNCIL_BODY.split("cgrid AS")[0].rstrip().rstrip(",")) + """SELECT
  CAST(row_number() OVER (ORDER BY fycoun) AS INTEGER) AS position, CAST(fycoun AS INTEGER) AS fycoun
FROM (SELECT DISTINCT fycoun FROM fw WHERE fycoun IS NOT NULL)"""

FOUNDING_YEAR_BOUNDS = _with(CLEAN, ESTAB_BODY.split("bounds AS")[0].rstrip().rstrip(",")) + """SELECT
  CAST(min(fyear_c) AS INTEGER) AS lo, CAST(max(fyear_c) AS INTEGER) AS hi, count(*) AS reports FROM fe"""

RECORDS_PER_ESTABLISHMENT = """SELECT row_number() OVER (ORDER BY n DESC, idnum) AS position, idnum, n FROM (
  SELECT idnum, count(*) AS n FROM survey_waves WHERE idnum IS NOT NULL GROUP BY idnum)"""

ESTABLISHMENTS_WITH_MIN_RECORDS = """SELECT idnum FROM survey_waves WHERE idnum IS NOT NULL GROUP BY idnum HAVING count(*) >= 3"""

RECORD_NUMBER_WITHIN_ESTABLISHMENT = """SELECT rec_no, idnum, year,
  row_number() OVER (PARTITION BY idnum ORDER BY year NULLS LAST, rec_no) AS seq
FROM survey_waves WHERE idnum IS NOT NULL"""

GLOBAL_RECORD_NUMBER = """SELECT rec_no, idnum, year,
  row_number() OVER (ORDER BY idnum NULLS LAST, year NULLS LAST, rec_no) AS row_number FROM survey_waves"""

PREVIEW_INDUSTRY_CODES = _CC + """SELECT CAST(row_number() OVER (ORDER BY rec_no) AS INTEGER) AS position, idnum, brval_b, br93_d, br00_d, br09_d
FROM (SELECT * FROM clean ORDER BY rec_no LIMIT 100)"""

PANEL_ATTRITION_BY_YEAR = """WITH pairs AS (SELECT DISTINCT idnum, year FROM survey_waves WHERE idnum IS NOT NULL AND year IS NOT NULL),
span AS (SELECT idnum, min(year) AS lo, max(year) AS hi FROM pairs GROUP BY idnum)
SELECT p.year, count(*) AS present, count(*) FILTER (WHERE p.year = s.lo) AS entering,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs q WHERE q.idnum = p.idnum AND q.year = p.year - 1)) AS continuing,
  count(*) FILTER (WHERE p.year = s.hi) AS leaving
FROM pairs p JOIN span s USING (idnum) GROUP BY p.year"""

ESTABLISHMENT_PANEL_SUMMARY = """SELECT idnum, count(*) AS records, count(DISTINCT year) AS years, min(year) AS first_year,
  max(year) AS last_year, CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS INTEGER) AS gaps
FROM survey_waves WHERE idnum IS NOT NULL GROUP BY idnum"""

ESTABLISHMENT_YEAR_GRID = """WITH ids AS (SELECT DISTINCT idnum FROM survey_waves WHERE idnum IS NOT NULL),
grid AS (SELECT idnum, CAST(y AS INTEGER) AS year FROM ids, range(1993, 2022) t(y))
SELECT g.idnum, g.year, count(s.rec_no) AS records FROM grid g
LEFT JOIN survey_waves s ON s.idnum = g.idnum AND s.year = g.year GROUP BY g.idnum, g.year"""

DUPLICATE_DELIVERIES = """SELECT idnum, year, count(*) AS records, count(DISTINCT rec_no) AS distinct_records,
  count(*) - count(DISTINCT rec_no) AS copies
FROM survey_waves WHERE idnum IS NOT NULL AND year IS NOT NULL GROUP BY idnum, year HAVING count(*) > 1"""

DEDUPE_DELIVERED_COPIES = f"SELECT DISTINCT ON (rec_no) {_RAW_COLS} FROM survey_waves"

LATEST_REPORT_PER_ESTABLISHMENT_YEAR = _CC + f"""SELECT {_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY idnum, year ORDER BY received_at DESC, rec_no DESC) AS rn
  FROM clean WHERE idnum IS NOT NULL AND year IS NOT NULL) WHERE rn = 1"""

_SAMPLE_PREFIX = _with(CLEAN, SECTOR, DERIVED, ELIGIBLE_CORE, TIME_INDEX, SAMPLE_BODY)

WAVES_OF_SAMPLE_ESTABLISHMENTS = _SAMPLE_PREFIX + f"SELECT {_RAW_COLS} FROM survey_waves WHERE idnum IN (SELECT idnum FROM sample)"

EXPORT_SAMPLE_CSV = ANALYSIS_SAMPLE
WRITE_SAMPLE_SNAPSHOT = ANALYSIS_SAMPLE

COUNCIL_COVERAGE_BY_SECTOR_YEAR = _SAMPLE_PREFIX + """SELECT sector, year, count(*) AS rows,
  count(*) FILTER (WHERE wcouncil = 1) AS council_rows, (count(*) FILTER (WHERE wcouncil = 1)) / count(*) AS council_share
FROM sample GROUP BY sector, year"""

PAY_BY_COUNCIL_AND_SECTOR = _SAMPLE_PREFIX + """SELECT sector, wcouncil, count(*) AS rows, avg(average_pay_ln) AS mean_ln_pay,
  stddev_samp(average_pay_ln) AS sd_ln_pay, avg(average_pay) AS mean_pay FROM sample GROUP BY sector, wcouncil"""

SAMPLE_CELLS_BY_SECTOR_SIZE = _SAMPLE_PREFIX + """SELECT sector, firmsize_f, count(*) AS rows, count(DISTINCT idnum) AS establishments,
  avg(emp) AS mean_emp FROM sample GROUP BY sector, firmsize_f"""

COUNCIL_ADOPTION_EVENTS = _SAMPLE_PREFIX + """, status AS (SELECT idnum, year, max(wcouncil) AS s FROM sample GROUP BY idnum, year),
prev AS (SELECT a.idnum, a.year, a.s, (SELECT max(b.year) FROM status b WHERE b.idnum = a.idnum AND b.year < a.year) AS prev_year FROM status a)
SELECT p.idnum, p.year, p.prev_year, CASE WHEN p.s > q.s THEN 'adopt' ELSE 'drop' END AS change
FROM prev p JOIN status q ON q.idnum = p.idnum AND q.year = p.prev_year WHERE p.s <> q.s"""

SAMPLE_FUNNEL = _SAMPLE_PREFIX + """SELECT 1 AS position, 'raw' AS stage, count(*) AS rows, count(DISTINCT idnum) AS establishments FROM survey_waves
UNION ALL SELECT 2, 'eligible', count(*), count(DISTINCT idnum) FROM elig
UNION ALL SELECT 3, 'complete', count(*), count(DISTINCT idnum) FROM nonnull
UNION ALL SELECT 4, 'sample', count(*), count(DISTINCT idnum) FROM sample"""

SECTOR_SWITCHERS = _with(CLEAN, SECTOR) + """SELECT idnum, CAST(count(DISTINCT sector) AS INTEGER) AS n_sectors,
  list_sort(list(DISTINCT sector)) AS sectors
FROM sect WHERE idnum IS NOT NULL AND sector IS NOT NULL GROUP BY idnum HAVING count(DISTINCT sector) >= 2"""

FOUNDING_YEAR_CONFLICTS = _CC + """SELECT idnum, CAST(count(DISTINCT fyear_c) AS INTEGER) AS n_values, min(fyear_c) AS min_fyear,
  max(fyear_c) AS max_fyear, arg_min(fyear_c, rec_no) AS first_fyear
FROM clean WHERE idnum IS NOT NULL AND fyear_c IS NOT NULL GROUP BY idnum HAVING count(DISTINCT fyear_c) >= 2"""

COUNCIL_STATUS_CONSISTENCY = _with(CLEAN, COUNCIL_BODY) + """SELECT
  CASE WHEN c.wcounc_b IS NULL THEN NULL WHEN c.wcounc_b = 2 THEN 1 ELSE 0 END AS wcouncil, s.wcounc_b2, count(*) AS rows
FROM clean c LEFT JOIN council s ON s.idnum = c.idnum AND s.year = c.year
WHERE c.idnum IS NOT NULL AND c.year BETWEEN 1998 AND 2021 GROUP BY 1, 2"""

UNMAPPED_INDUSTRY_CODES = _CC + """, codes AS (
  SELECT 'br93_d' AS source_column, br93_d AS code, idnum FROM clean WHERE br93_d IS NOT NULL
  UNION ALL SELECT 'br00_d', br00_d, idnum FROM clean WHERE br00_d IS NOT NULL
  UNION ALL SELECT 'br09_d', br09_d, idnum FROM clean WHERE br09_d IS NOT NULL)
SELECT source_column, code, count(*) AS rows, count(DISTINCT idnum) AS establishments FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM sector_rules r WHERE r.source_column = c.source_column AND r.code = c.code)
GROUP BY source_column, code"""

ITEM_NONRESPONSE_BY_YEAR = " UNION ALL ".join(
    f"SELECT year, '{c}' AS variable, count(*) AS rows, count(*) FILTER (WHERE {c} = -9) AS no_answer, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS not_asked FROM survey_waves GROUP BY year"
    for c in study.CODED_COLUMNS
)

_LABELLED = {"wcounc_b": "wcounc_label", "wagree_d": "wagree_label", "esitl_d": "esitl_label", "whire_b": "whire_label"}

DECODE_VALUE_LABELS = "SELECT s.rec_no, " + ", ".join(
    f"(SELECT trim(any_value(l.label), ' \t\n\r') FROM value_labels l WHERE l.variable = '{c}' AND l.code = s.{c}) AS {n}"
    for c, n in _LABELLED.items()
) + " FROM survey_waves s"

REASONS = """labelled AS (SELECT DISTINCT variable FROM value_labels WHERE variable <> 'fycoun_c'),
vals AS (UNPIVOT (SELECT rec_no, """ + ", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in study.CODED_COLUMNS if c != "fycoun_c") + """ FROM survey_waves)
         ON """ + ", ".join(c for c in study.CODED_COLUMNS if c != "fycoun_c") + """ INTO NAME variable VALUE code),
reasons AS (
  SELECT rec_no, 'missing_id' AS reason FROM survey_waves WHERE idnum IS NULL
  UNION ALL SELECT rec_no, 'missing_year' FROM survey_waves WHERE year IS NULL
  UNION ALL SELECT rec_no, 'year_out_of_range' FROM survey_waves WHERE year NOT BETWEEN 1993 AND 2021
  UNION ALL SELECT rec_no, 'negative_wage' FROM survey_waves WHERE wsum_c < 0 AND wsum_c <> -9
  UNION ALL SELECT rec_no, 'count_above_total' FROM survey_waves
    WHERE empt_c IS NOT NULL AND emppt_c IS NOT NULL AND empw_c IS NOT NULL AND empt_c <> -9 AND emppt_c <> -9 AND empw_c <> -9
      AND (emppt_c > empt_c OR empw_c > empt_c)
  UNION ALL SELECT v.rec_no, 'unknown_code' FROM vals v WHERE v.variable IN (SELECT variable FROM labelled)
    AND NOT EXISTS (SELECT 1 FROM value_labels l WHERE l.variable = v.variable AND l.code = v.code))"""

QUARANTINE_INVALID_RECORDS = _with(REASONS) + "SELECT DISTINCT rec_no, reason FROM reasons"

PAY_BY_COUNCIL_AGE = (
    "WITH ep AS (" + ELIGIBLE_PANEL + """) SELECT council_spell, count(*) AS rows, count(DISTINCT idnum) AS establishments,
  avg(average_pay_ln) AS mean_ln_pay, avg(wcouncil) AS council_share FROM ep WHERE council_spell IS NOT NULL GROUP BY council_spell"""
)

PAY_BY_ESTABLISHMENT_AGE = (
    "WITH ep AS (" + ELIGIBLE_PANEL + """) SELECT CAST(floor(estab_spell / 10) * 10 AS INTEGER) AS age_band, count(*) AS rows,
  count(DISTINCT idnum) AS establishments, avg(average_pay_ln) AS mean_ln_pay FROM ep WHERE estab_spell IS NOT NULL GROUP BY 1"""
)

FILL_SECTOR_GAPS = _with(CLEAN, SECTOR) + """SELECT rec_no, idnum, year, sector,
  coalesce(last_value(sector IGNORE NULLS) OVER (PARTITION BY idnum ORDER BY year NULLS LAST, rec_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(sector IGNORE NULLS) OVER (PARTITION BY idnum ORDER BY year NULLS LAST, rec_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS sector_filled
FROM sect WHERE idnum IS NOT NULL"""

FILL_FOUNDING_YEARS = _CC + """SELECT rec_no, idnum, year,
  last_value(fyear_c IGNORE NULLS) OVER (PARTITION BY idnum ORDER BY year NULLS LAST, rec_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fyear_down,
  coalesce(last_value(fycoun_c IGNORE NULLS) OVER (PARTITION BY idnum ORDER BY year NULLS LAST, rec_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(fycoun_c IGNORE NULLS) OVER (PARTITION BY idnum ORDER BY year NULLS LAST, rec_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS fycoun_both
FROM clean WHERE idnum IS NOT NULL"""

# Revisions: the winner per key, then the upserted panel.
WINNERS = """rv AS (SELECT *, lower(trim(action)) AS act FROM wave_revisions),
win AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY idnum, year) AS revisions,
          row_number() OVER (PARTITION BY idnum, year ORDER BY revised_at DESC, rev_id DESC) AS rn
        FROM rv WHERE act IN ('update', 'delete')) WHERE rn = 1)"""

_CODED = ", ".join(study.CODED_COLUMNS)
REVISED = f"""revised AS (
  SELECT {_RAW_COLS}, CAST(NULL AS BIGINT) AS rev_id FROM survey_waves s
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.idnum = s.idnum AND w.year = s.year)
  UNION ALL
  SELECT (SELECT min(s.rec_no) FROM survey_waves s WHERE s.idnum = w.idnum AND s.year = w.year) AS rec_no,
         w.idnum, w.year, w.revised_at AS received_at, {', '.join('w.' + c for c in study.CODED_COLUMNS)},
         CAST(NULL AS VARCHAR) AS activity_txt, w.rev_id
  FROM win w WHERE w.act = 'update')"""

APPLY_WAVE_REVISIONS = _with(WINNERS, REVISED) + "SELECT * FROM revised"

REVISION_AUDIT = _with(WINNERS) + """SELECT w.idnum, w.year, w.revisions, w.rev_id AS winner_rev_id, w.act AS winner_action,
  (SELECT count(*) FROM survey_waves s WHERE s.idnum = w.idnum AND s.year = w.year) AS original_records,
  CASE WHEN w.act = 'update' AND (SELECT count(*) FROM survey_waves s WHERE s.idnum = w.idnum AND s.year = w.year) > 0 THEN 'replaced'
       WHEN w.act = 'update' THEN 'inserted'
       WHEN (SELECT count(*) FROM survey_waves s WHERE s.idnum = w.idnum AND s.year = w.year) > 0 THEN 'withdrawn'
       ELSE 'nothing' END AS outcome
FROM win w"""

REVISED_ANALYSIS_SAMPLE = (
    _with(WINNERS, REVISED, _clean_cte("revised"), SECTOR, DERIVED, ELIGIBLE_CORE, TIME_INDEX, SAMPLE_BODY)
    + "SELECT * FROM sample"
)

# The release: copies in the revised panel go, then each row is judged and followed by its number in ``panel``.
RELEASE_STUDY_DATA = (
    _with(
        WINNERS, REVISED,
        "panel AS (SELECT * EXCLUDE (rec_no), rec_no AS old_rec, row_number() OVER () AS rec_no FROM (SELECT DISTINCT ON (rec_no, rev_id) * FROM revised))",
        REASONS.replace("survey_waves", "panel"), "good AS (SELECT * FROM panel WHERE rec_no NOT IN (SELECT rec_no FROM reasons))",
        _clean_cte("good"), SECTOR, DERIVED, ELIGIBLE_CORE, TIME_INDEX,
        SAMPLE_BODY.replace("SELECT idnum, year, CAST", "SELECT rec_no, idnum, year, CAST").replace(f"SELECT {_SAMPLE_COLS}", f"SELECT rec_no, {_SAMPLE_COLS}"),
    )
    + f"SELECT p.old_rec AS rec_no, p.rev_id, {', '.join('s.' + c for c in study.SAMPLE_COLUMNS)} FROM sample s JOIN panel p USING (rec_no)"
)

PANEL_AS_OF = f"""WITH rv AS (SELECT * FROM (SELECT *, lower(trim(action)) AS act,
    row_number() OVER (PARTITION BY idnum, year, revised_at ORDER BY rev_id DESC) AS rn
    FROM wave_revisions WHERE lower(trim(action)) IN ('update', 'delete')) WHERE rn = 1),
ended AS (SELECT *, lead(revised_at) OVER (PARTITION BY idnum, year ORDER BY revised_at) AS valid_to FROM rv),
given AS (SELECT s.*, (SELECT min(revised_at) FROM rv r WHERE r.idnum = s.idnum AND r.year = s.year) AS valid_to
          FROM (SELECT DISTINCT ON (rec_no) * FROM survey_waves) s)
SELECT rec_no, CAST(NULL AS BIGINT) AS rev_id, idnum, year, received_at AS valid_from, valid_to, {_CODED}, activity_txt
FROM given WHERE valid_to IS NULL OR valid_to > received_at
UNION ALL SELECT NULL, rev_id, idnum, year, revised_at, valid_to, {_CODED}, NULL FROM ended WHERE act = 'update'"""

_LATEST = f"latest AS ({LATEST_REPORT_PER_ESTABLISHMENT_YEAR})"

GROUP_TIME_ADOPTION_EFFECTS = _with(_LATEST, _clean_cte("latest"), SECTOR, DERIVED, ELIGIBLE_CORE, TIME_INDEX, SAMPLE_BODY) + """,
status AS (SELECT idnum, min(year) AS first, min(year) FILTER (WHERE wcouncil = 1) AS g FROM sample GROUP BY idnum),
cohorts AS (SELECT DISTINCT g FROM status WHERE g > first),
changes AS (SELECT c.g, s.year, t.g IS NOT NULL AS adopter, s.average_pay_ln - b.average_pay_ln AS change
            FROM cohorts c JOIN status t ON (t.g = c.g AND t.g > t.first) OR t.g IS NULL
            JOIN sample b ON b.idnum = t.idnum AND b.year = c.g - 1 JOIN sample s ON s.idnum = t.idnum AND s.year <> c.g - 1)
SELECT g AS adoption_year, year, count(*) FILTER (WHERE adopter) AS adopters, count(*) FILTER (WHERE NOT adopter) AS controls,
  avg(change) FILTER (WHERE adopter) - avg(change) FILTER (WHERE NOT adopter) AS effect,
  CASE WHEN count(*) FILTER (WHERE adopter) > 1 AND count(*) FILTER (WHERE NOT adopter) > 1 THEN
    sqrt(var_pop(change) FILTER (WHERE adopter) / count(*) FILTER (WHERE adopter)
         + var_pop(change) FILTER (WHERE NOT adopter) / count(*) FILTER (WHERE NOT adopter)) END AS std_error
FROM changes GROUP BY ALL HAVING count(*) FILTER (WHERE adopter) > 0"""

ADOPTION_HAZARD = _with(_LATEST, _clean_cte("latest"), SECTOR, DERIVED, ELIGIBLE_CORE) + """,
founded AS (SELECT idnum, arg_min(fyear_c, rec_no) AS fyear FROM survey_waves
            WHERE year IS NOT NULL AND year <> -9 AND fyear_c IS NOT NULL AND fyear_c <> -9 GROUP BY idnum),
risk AS (SELECT e.idnum, e.year - f.fyear + 1 AS age, e.wcouncil,
           (SELECT arg_min(firmsize, year) FROM elig x WHERE x.idnum = e.idnum) AS size
         FROM elig e JOIN founded f USING (idnum)
         WHERE EXISTS (SELECT 1 FROM elig x WHERE x.idnum = e.idnum AND x.year = e.year - 1)
           AND NOT EXISTS (SELECT 1 FROM elig x WHERE x.idnum = e.idnum AND x.year < e.year AND x.wcouncil = 1)),
rates AS (SELECT size, age, count(*) AS at_risk, CAST(sum(wcouncil) AS BIGINT) AS adoptions FROM risk WHERE age >= 1 GROUP BY ALL)
SELECT CASE size WHEN 1 THEN 'less10' WHEN 2 THEN 'less50' WHEN 3 THEN 'less250' ELSE 'more250' END AS firmsize_f, age, at_risk, adoptions,
  adoptions / at_risk AS hazard,
  (SELECT product(1 - r.adoptions / r.at_risk) FROM rates r WHERE r.size = rates.size AND r.age <= rates.age) AS share_without
FROM rates"""

# Streams end in the same tables as their batch counterparts.
STREAM_INGEST_WAVES = _CC + f"SELECT DISTINCT ON (rec_no) {_RAW_COLS} FROM clean"
STREAM_LATEST_REPORT = LATEST_REPORT_PER_ESTABLISHMENT_YEAR
STREAM_MISSING_PROFILE = MISSING_PROFILE
STREAM_QUARANTINE_INVALID_RECORDS = QUARANTINE_INVALID_RECORDS
STREAM_REVISION_MERGE = APPLY_WAVE_REVISIONS
STREAM_ANALYSIS_SAMPLE = ANALYSIS_SAMPLE
STREAM_COUNCIL_SPELLS = COUNCIL_SPELLS
STREAM_WAVE_ARRIVALS = """SELECT year, CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS delivery_month,
  count(DISTINCT rec_no) AS records,
  count(DISTINCT rec_no) FILTER (WHERE (received_at AT TIME ZONE 'UTC') >= make_timestamp(year + 1, 7, 1, 0, 0, 0)) AS late
FROM survey_waves GROUP BY 1, 2"""
