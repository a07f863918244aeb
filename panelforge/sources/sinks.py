"""Writers for finished samples: delimited text for outside use and a typed Parquet snapshot.

Both overwrite their target folder on a re-run (Spark's overwrite save mode) rather than adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelforge.functions.levels import LEVELS_KEY


def write_csv(df: DataFrame, path: str, null_value: str = "NA") -> None:
    """Comma-separated part files, each with a header line; missing values written as ``NA``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "NA") -> DataFrame:
    """Read files written by :func:`write_csv` back with the given column types."""
    plain = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return (
        spark.read.option("header", True)
        .option("nullValue", null_value)
        .option("enforceSchema", False)
        .schema(plain)
        .csv(path)
    )


def write_snapshot(df: DataFrame, path: str) -> None:
    """Parquet snapshot; column metadata (including factor level orders) travels in the file schema."""
    df.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def level_orders(df: DataFrame) -> dict[str, list[str]]:
    """Level orders stored on the columns of ``df``."""
    return {
        f.name: list(f.metadata[LEVELS_KEY])
        for f in df.schema.fields
        if f.metadata and LEVELS_KEY in f.metadata
    }


def _files(spark: SparkSession, path: str):
    """Hadoop's path object for ``path`` and the file system that holds it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_note(spark: SparkSession, path: str) -> str | None:
    """A small text file, or None if there is none."""
    place, files = _files(spark, path)
    if not files.exists(place):
        return None
    stream = files.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: readers see the old text or the new one, whole."""
    new, files = _files(spark, f"{path}.new")
    stream = files.create(new, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(new, jvm.org.apache.hadoop.fs.Path(path), options)


def state_of(spark: SparkSession, sources: list[str]) -> str:
    """The files of all sources with their sizes and dates: equal states mean unchanged sources."""
    found = []
    for source in sources:
        place, files = _files(spark, source)
        listing = files.listFiles(place, True)
        while listing.hasNext():
            f = listing.next()
            found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))
