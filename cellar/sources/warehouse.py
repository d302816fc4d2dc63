"""Gold tables in a catalog database whose data lives under one root folder.

Parquet tables cannot be overwritten by a plan that reads them, and a failed
in-place overwrite would leave nothing readable. So every replace writes a
new folder and then re-points the catalog table at it (``ALTER TABLE ... SET
LOCATION``). If the write fails the table still points at the old, complete
folder. Appends go to the current folder. This assumes one writer per table.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellar.session import scratch_path, unsorted_partitions
from cellar.sources.files import file_system


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"cellar_{uuid.uuid4().hex[:10]}"
        self.fmt = fmt
        # Several threads may load tables at once, but append to one table in turn.
        self._turns: dict[str, threading.RLock] = defaultdict(threading.RLock)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                  f"LOCATION '{self.root}/_catalog'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """An empty warehouse in a new folder under the shared checkpoint folder."""
        return cls(spark, scratch_path(spark, label))

    # -- names and reads -------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def read_bronze(self, source: str) -> DataFrame:
        """The landed raw snapshot of a source table."""
        return self.read(f"bronze_{source}")

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise KeyError(f"no location for {name}")

    def _new_folder(self, name: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{name}/v{stamp}-{uuid.uuid4().hex[:6]}"

    # -- writes ----------------------------------------------------------
    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Replace the table's rows with ``df``; returns the number of rows written."""
        folder, rows = self._write(df, name, partition_by)
        self._point(name, folder, df.schema, partition_by)
        return rows

    def _write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> tuple[str, int]:
        """Write ``df`` to a new folder of the table, which the catalog does not show yet."""
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        folder = self._new_folder(name)
        writer = observed.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            self._save_partitioned(writer.partitionBy(*partition_by), folder, df.sparkSession)
        else:
            writer.save(folder)
        return folder, int(obs.get["rows"])

    def _save_partitioned(self, writer: DataFrameWriter, folder: str, session: SparkSession) -> None:
        with self._turns["*"], unsorted_partitions(session):  # the session's settings are shared
            writer.save(folder)

    def _point(self, name: str, folder: str, schema: StructType, partition_by=None) -> None:
        q = self.qualified(name)
        if self.exists(name):
            self.spark.sql(f"DROP TABLE {q}") if partition_by else self.spark.sql(
                f"ALTER TABLE {q} SET LOCATION '{folder}'")
            if not partition_by:
                self.spark.catalog.refreshTable(q)
                return
        if not partition_by:
            self.spark.catalog.createTable(q, path=folder, source=self.fmt)
        else:
            # With declared types, partition values keep theirs: the text 007 stays text.
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            parts = ", ".join(f"`{c}`" for c in partition_by)
            self.spark.sql(f"CREATE TABLE {q} ({columns}) USING {self.fmt} "
                           f"PARTITIONED BY ({parts}) LOCATION '{folder}'")
            self.spark.sql(f"MSCK REPAIR TABLE {q}")

    def replace_bucketed(self, df: DataFrame, name: str, columns: list[str], buckets: int) -> int:
        """Replace the table's rows with ``df`` in one file per bucket of ``columns``; returns the number of rows written.

        Joins and groupings by these columns then read the table without a shuffle.
        """
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        placed = df.repartition(buckets, *columns).observe(obs, F.count(F.lit(1)).alias("rows"))
        folder, staged = self._new_folder(name), self.qualified(f"{name}_{uuid.uuid4().hex[:8]}")
        # Only a catalog table can be written in buckets; dropping its entry leaves the files.
        placed.write.format(self.fmt).bucketBy(buckets, *columns).option("path", folder).saveAsTable(staged)
        self.spark.sql(f"DROP TABLE {staged}")
        self.drop(name)
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        keys = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({fields}) USING {self.fmt} "
                       f"CLUSTERED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{folder}'")
        return int(obs.get["rows"])

    def append(self, df: DataFrame, name: str) -> int:
        """Append rows by column name, creating the table if it is missing."""
        with self._turns[name]:
            return self._append(df, name)

    def _append(self, df: DataFrame, name: str) -> int:
        if not self.exists(name):
            return self.replace(df, name)
        target_cols = self.read(name).columns
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        observed = df.select(*target_cols).observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.format(self.fmt).mode("append")
        parts = self.partition_columns(name)
        if parts:
            self._save_partitioned(writer.partitionBy(*parts), self.location(name), df.sparkSession)
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)}")
        else:
            writer.save(self.location(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        return int(obs.get["rows"])

    def append_missing(self, df: DataFrame, name: str) -> int:
        """Append the rows that the table does not hold yet, counting repeats.

        Appending the same rows again changes nothing.
        """
        stored = self.read_or_none(name)
        if stored is None:
            return self.replace(df, name)
        return self.append(df.select(*stored.columns).exceptAll(stored), name)

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{name}")
                if c.isPartition]

    def partition_values(self, name: str) -> DataFrame:
        """The values of a table's only partition column as the catalog lists them, in a column of its name and type."""
        (column,) = self.partition_columns(name)
        kind = self.read(name).schema[column].dataType.simpleString()
        listed = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}")
        return listed.select(F.expr(f"try_cast(substring_index(partition, '=', -1) AS {kind})").alias(column))

    def append_evolving(self, df: DataFrame, name: str) -> int:
        """Append rows that may bring new columns; older rows read NULL there."""
        if not self.exists(name):
            return self.replace(df, name)
        current = self.read(name)
        have = {c.lower() for c in current.columns}
        new = [f for f in df.schema.fields if f.name.lower() not in have]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({cols})")
            self.spark.catalog.refreshTable(self.qualified(name))
        current = self.read(name)
        given = {c.lower(): c for c in df.columns}
        aligned = df.select(*[
            (F.col(f"`{given[f.name.lower()]}`") if f.name.lower() in given
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in current.schema.fields])
        return self.append(aligned, name)

    def overwrite_partitions(self, df: DataFrame, name: str) -> int:
        """Replace only the partitions that ``df`` has rows for (dynamic overwrite).

        ``df`` must not read the table itself; materialise it first if it does.
        """
        with self._turns["*"]:  # the session's overwrite mode is shared
            return self._overwrite_partitions(df, name)

    def _overwrite_partitions(self, df: DataFrame, name: str) -> int:
        target_cols = self.read(name).columns
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        observed = df.select(*target_cols).observe(obs, F.count(F.lit(1)).alias("rows"))
        # The setting must reach the session that runs the write, which for a
        # streaming micro-batch is a clone of the warehouse's session.
        session = df.sparkSession
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = session.conf.get(key)
        session.conf.set(key, "dynamic")
        try:
            with unsorted_partitions(session):
                (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .insertInto(self.qualified(name)))
        finally:
            session.conf.set(key, previous)
        self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)}")
        self.spark.catalog.refreshTable(self.qualified(name))
        return int(obs.get["rows"])

    def superseded_folders(self, name: str) -> list[str]:
        """Folders of the table's earlier versions and of failed writes, oldest first.

        Replacing a table leaves the version before it in place for readers that
        still use it. Nothing here deletes them: remove them once no job reads them.
        """
        fs, folder = file_system(self.spark, f"{self.root}/{name}")
        if not fs.exists(folder):
            return []
        current = self.location(name).rstrip("/").rpartition("/")[2] if self.exists(name) else None
        names = sorted(f.getPath().getName() for f in fs.listStatus(folder))
        return [f"{self.root}/{name}/{n}" for n in names if n != current]

    def drop(self, name: str) -> None:
        """Remove the table from the catalog; its folders stay as history."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def recreate(self, df: DataFrame, name: str, schema: StructType | None = None) -> int:
        """Create the table anew from ``df``, with a declared schema if one is given.

        Columns are matched to the schema by name, ignoring case. The rows are
        written first, so a failed write leaves the old table in place.
        """
        if schema is not None:
            given = {c.lower(): c for c in df.columns}
            df = df.select(*[F.col(f"`{given[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                             for f in schema.fields])
        folder, rows = self._write(df, name)
        self.drop(name)
        self._point(name, folder, df.schema)
        return rows
