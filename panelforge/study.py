"""Study configuration for the yearly establishment survey.

Operators in ``functions`` and ``operators`` know nothing about this survey; every survey-specific
constant (column names, code values, year windows, factor levels) lives here.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY = "idnum"
PERIOD = "year"
RECORD = "rec_no"

# Raw code meaning "no answer" in every numeric column of a delivery.
NO_ANSWER = -9

# The 18 coded answer columns of a delivery, in file order.
CODED_COLUMNS = [
    "wcounc_b", "fycoun_c", "fyear_c", "br93_d", "br00_d", "br09_d", "brval_b", "empt_c", "emppt_c",
    "empw_c", "emppt_b", "empdis_c", "wsum_c", "wagree_d", "esitl_d", "whire_b", "newf_b", "outf_b",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("rec_no", T.LongType()),
        T.StructField("idnum", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [
        T.StructField(c, T.DoubleType() if c == "wsum_c" else T.IntegerType())
        for c in CODED_COLUMNS
    ]
    + [T.StructField("activity_txt", T.StringType())]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
REQUIRED_NUMERIC = ["rec_no", "idnum", "year"] + CODED_COLUMNS

# Columns profiled for item non-response, in the order they are reported.
PROFILED_COLUMNS = [
    "idnum", "wcounc_b", "empt_c", "emppt_b", "empdis_c", "fycoun_c", "fyear_c", "whire_b",
    "esitl_d", "newf_b", "outf_b",
]

INDUSTRY_COLUMNS = ["br93_d", "br00_d", "br09_d"]

# Council spells: the grid runs 1998-2021; earlier founding years and the code 9999 ("long ago")
# are raised to the floor, later years are unknown.
COUNCIL_FIRST_YEAR = 1998
COUNCIL_LAST_YEAR = 2021
COUNCIL_LONG_AGO = 9999

# The global time index covers the survey years 1995-2021, 27 per establishment.
INDEX_FIRST_YEAR = 1995
INDEX_LAST_YEAR = 2021

# Survey years of the delivered file.
SURVEY_FIRST_YEAR = 1993
SURVEY_LAST_YEAR = 2021

MIN_EMPLOYEES = 5
MIN_OBSERVATIONS = 3
COUNCIL_YES = 2
AGREEMENT_SECTORAL = 2
PROFIT_NOT_APPLICABLE = 6

# Factor levels, baseline first.
SECTOR_LEVELS = [
    "public", "agriculture", "art", "buservices", "construction", "edu", "finance", "health",
    "manufacturing", "mining", "others", "resthotels", "transcom", "wholesretail",
]
COUNCIL_LABELS = {0: "NoWC", 1: "WC"}
AGREEMENT_LABELS = {0: "NoSA", 1: "SA"}
PROFIT_LABELS = {5: "unsatisfactory", 4: "sufficient", 3: "satisfactory", 2: "good", 1: "very good"}
SIZE_LABELS = {1: "less10", 2: "less50", 3: "less250", 4: "more250"}
# Upper edges of the size classes 1-3; each edge belongs to the lower class.
SIZE_EDGES = [10, 50, 250]

SAMPLE_COLUMNS = [
    "idnum", "year", "time", "average_pay", "average_pay_ln", "wcouncil", "wcouncil_f", "wagree",
    "wagree_f", "sector", "profit", "emp", "empt", "empw", "firmsize", "firmsize_f",
]

ELIGIBLE_COLUMNS = [
    "rec_no", "idnum", "year", "fycoun", "fyear", "council_spell", "estab_spell", "wcouncil",
    "sector", "emp", "average_pay", "average_pay_ln", "wagree", "wcouncil_f", "wagree_f", "whire",
    "profit", "startup", "spinoff", "empt", "empw", "firmsize", "firmsize_f",
]
