"""File sources and sinks: header CSV as text, and safe replacement of a stored path."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.names import normalize_columns
from cellar.session import materialize

# CSV options used for both writing and reading, so that a round trip keeps
# quotes, commas, line breaks and surrounding spaces inside values.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder; every value is written as text."""
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    text.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV with every column as text and normalised column names.

    No type inference: ``12.0``, leading zeros and ``NULL`` stay as written.
    An empty unquoted field reads as NULL.
    """
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return normalize_columns(df)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """A stored table read by path in any Spark file format."""
    return spark.read.format(fmt).options(**options).load(path)


def read_csv_lines(spark: SparkSession, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows, broken lines) of header CSV files in which every line is one record.

    Rows have ``columns`` as text, with NULL for an empty field. A line with another number
    of fields is broken; it is returned unchanged, in the column ``line``. As no value holds a
    line break, one large file is read by several tasks. A line equal to the header is no record.
    """
    broken = "__broken"
    schema = ", ".join(f"`{c}` string" for c in [*columns, broken])
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "multiLine")}
    lines = spark.read.text(path).where(F.col("value") != ",".join(columns))
    record = F.from_csv("value", schema, {**options, "columnNameOfCorruptRecord": broken})
    sound = F.col("r").isNotNull() & F.col(f"r.{broken}").isNull() & (F.col("value") != "")
    # Of sound lines only the fields are stored, not the text once more.
    parsed = materialize(lines.select("value", record.alias("r")).select(
        F.when(~sound, F.col("value")).alias("line"), *[F.col(f"r.`{c}`").alias(f"f_{c}") for c in columns]))
    return (parsed.where(F.col("line").isNull()).select(*[F.col(f"`f_{c}`").alias(c) for c in columns]),
            parsed.where(F.col("line").isNotNull()).select("line"))


# Types that can be read as any later one in the same row without loss.
WIDENING = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def append_delivery(df: DataFrame, archive: str) -> str:
    """Add a delivery to the archive at this path, in a folder of its own; earlier files stay as they are."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{archive.rstrip('/')}/delivery-{stamp}-{uuid.uuid4().hex[:6]}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All deliveries as one table, with every column that any of them has, in the widest of its types.

    A column is NULL in deliveries that lack it. Types that don't widen into each other are an error.
    """
    fs, root = file_system(spark, archive)
    folders = sorted(f.getPath().toString() for f in fs.listStatus(root))
    types: dict[str, str] = {}
    for folder in folders:  # one footer per delivery
        for field in spark.read.parquet(folder).schema:
            types[field.name] = _wider(field.name, types.get(field.name), field.dataType.simpleString())
    return spark.read.schema(", ".join(f"`{n}` {t}" for n, t in types.items())).parquet(*folders)


def _wider(name: str, one: str | None, two: str) -> str:
    if one is None or one == two:
        return two
    for row in WIDENING:
        if one in row and two in row:
            return max(one, two, key=row.index)
    raise TypeError(f"column {name} is {one} in one delivery and {two} in another")


def file_system(spark: SparkSession, path: str):
    """The file system behind ``path``, and the path as that system takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def replace_path(df: DataFrame, path: str, fmt: str = "parquet") -> str | None:
    """Replace the data stored at ``path``; a failure leaves the old copy readable.

    The new copy is written beside the old one first. Only when that write has
    succeeded is the old copy moved aside (kept, not deleted) and the new copy
    moved into place; between the two moves nothing is readable. A failed write leaves
    the old copy untouched, and a failed second move puts it back. Returns
    the folder the previous copy was moved to, if there was one.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{token}"
    df.write.format(fmt).mode("errorifexists").save(staging)
    fs, target = file_system(spark, path)
    _, staged = file_system(spark, staging)
    previous = None
    if fs.exists(target):
        previous = f"{path.rstrip('/')}.previous-{token}"
        _, prev = file_system(spark, previous)
        if not fs.rename(target, prev):
            raise OSError(f"could not move {path} aside")
    if not fs.rename(staged, target):
        if previous is not None:
            fs.rename(prev, target)
        raise OSError(f"could not move the new copy into {path}")
    return previous
