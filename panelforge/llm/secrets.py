r"""Find credentials in text and tell owner-specific ones from widely copied examples.

Every candidate's hash is counted over the whole corpus by distinct documents and owners. A value that
one owner holds looks like a live credential; one that several owners hold is a copied example.
Assignments to password-like names, cloud access keys and long hexadecimal runs are always reported,
with that verdict; other long opaque tokens are reported only when they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# A run of 20 or more token characters that holds a digit, a capital and a small letter.
OPAQUE = (
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])"
    r"[A-Za-z0-9_-]{20,}+"
)
KINDS = ["assign", "access", "hex", "opaque"]
MATCHES = "array<struct<rank:int,k:int,gap:int,size:int,secret_size:int,hash:string>>"
MIN_ASSIGNED = 8
MAX_OWNERS = 1
STRETCH = 1000


def pattern_matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost, non-overlapping matches: how far each is from the one before, its length, and a hash of the secret."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    secret = lambda v: F.regexp_extract(v, ASSIGN, 2) if kind == "assign" else v
    matches = F.transform(
        F.filter(pairs, lambda p: p["value"].isNotNull()),
        lambda p, k: F.struct(
            F.lit(KINDS.index(kind)).alias("rank"), k.alias("k"), F.length(p["gap"]).alias("gap"), F.length(p["value"]).alias("size"),
            F.length(secret(p["value"])).alias("secret_size"), F.sha2(secret(p["value"]), 256).alias("hash"),
        ),
    )
    # Most texts hold none and need not be split.
    return F.when(F.size(found) > 0, matches).otherwise(F.array().cast(MATCHES))


def placed(matches: DataFrame) -> DataFrame:
    """Matches with ``start`` and ``end`` in code points. Short assignments go, and so do opaque tokens that overlap another secret."""
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "rank").orderBy("k"))
    spans = matches.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.col("size"))
    spans = spans.withColumn("kind", F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1))
    spans = spans.where((F.col("kind") != "assign") | (F.col("secret_size") >= MIN_ASSIGNED))
    sure = lambda c: F.when(F.col("kind") != "opaque", F.col(c))
    by_start = Window.partitionBy("row").orderBy("start")
    before = F.max(sure("end")).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(sure("start")).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    overlaps = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    return spans.withColumn("overlaps", overlaps).where((F.col("kind") != "opaque") | ~F.col("overlaps"))


def find_secrets(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", owner: str = "source", max_owners: int = MAX_OWNERS
) -> DataFrame:
    """One row per document with its secrets, sorted by position: ``(doc_id, secrets)``.

    Each secret has ``start``, ``end``, ``kind``, the number of ``documents`` and ``owners`` that hold the same
    value anywhere in the corpus, and ``live``: at most ``max_owners`` owners hold it. An opaque token is
    reported only if it is live and no other secret of its text overlaps it. A NULL text holds nothing;
    documents without an owner count as one owner. Repeated rows each give a row, and other columns of
    ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = zip([ASSIGN, ACCESS, HEX, OPAQUE], KINDS)
    # Only places and hashes are kept: the text is read once and no secret is written to disk.
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc).alias("doc_id"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.concat(*[pattern_matches(body, pattern, kind) for pattern, kind in patterns]).alias("matches"),
    ).checkpoint()
    candidates = placed(found.select("row", "doc_id", "owner", F.inline("matches")))
    spread = (
        candidates.groupBy("hash", "owner", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("hash", "owner").agg(F.count("one").alias("documents"))
        .groupBy("hash").agg(F.sum("documents").alias("documents"), F.count("documents").alias("owners"))
        .withColumn("live", F.col("owners") <= max_owners)
    )
    secret = F.struct("start", "rank", "end", "kind", "documents", "owners", "live")
    secrets = (
        candidates.join(spread, "hash")
        .where((F.col("kind") != "opaque") | F.col("live"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    )
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return found.select("row", "doc_id").join(secrets, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))


def redact_secrets(docs: DataFrame, doc: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[kind]``; all rows and columns stay.

    Overlapping secrets become one mark. Rows find their secrets by document id and text hash, so
    repeated ids and rows are safe. A NULL text stays NULL.
    """
    keyed = docs.withColumn("__key", F.concat_ws(":", F.col(doc).cast("string"), F.xxhash64(text).cast("string")))
    found = (
        find_secrets(keyed.select(F.col("__key"), F.col(text), F.col(owner)), "__key", text, owner)
        .where(F.size("secrets") > 0)
        .groupBy(F.col("doc_id").alias("__key")).agg(F.first("secrets").alias("secrets"))
        .select("__key", F.inline("secrets"))
    )
    earlier = Window.partitionBy("__key").orderBy("start", "rank", "end").rowsBetween(Window.unboundedPreceding, -1)
    marks = found.withColumn("clear", F.coalesce(F.max("end").over(earlier), F.lit(0))).groupBy("__key").agg(
        F.array_sort(F.collect_list(F.when(F.col("clear") <= F.col("start"), F.struct("start", "clear", "kind")))).alias("__marks"),
        F.max("end").alias("__rest"),
    )
    # Places in a text are counted from its start; in short stretches the way is short.
    stretches = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))

    def part(stretches: Column, start: Column, size: Column) -> Column:
        near = F.slice(stretches, (start / STRETCH).cast("int") + 1, (size / STRETCH).cast("int") + 2)
        return F.substring(F.array_join(near, ""), start % STRETCH + 1, size)

    def masked(stretches: Column) -> Column:
        pieces = F.transform(
            "__marks", lambda m: F.concat(part(stretches, m["clear"], m["start"] - m["clear"]), F.lit("["), m["kind"], F.lit("]"))
        )
        return F.concat(F.array_join(pieces, ""), part(stretches, F.col("__rest"), F.length(text) - F.col("__rest")))

    # A list of one: the stretches are worked out once for each text.
    clean = F.when(F.col("__marks").isNull(), F.col(text)).otherwise(F.transform(F.array(stretches), masked)[0])
    return keyed.join(marks, "__key", "left").withColumn(text, clean).select(*docs.columns)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by kind, a digest of the sure spans, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
        count("opaque").alias("n_opaque"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
