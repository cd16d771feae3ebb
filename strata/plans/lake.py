"""The lake: raw, processed and quarantine zones of versioned snapshots, and a run ledger.

A snapshot is an ordinary Spark write to ``<root>/<zone>/<dataset>/<version>/`` (or one
``load_id=<n>`` folder per delivery of a bulk landing). Only after a write commits is a row
appended to the ledger, a Parquet table of what landed where. Readers choose snapshots from
the ledger, so a folder left by a stopped job is never read: it has no ledger row.

Files are never changed. When records have to go from stored files, what stays of those files
is written beside their folder, and the files are listed as replaced; every read goes by that list.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_version

log = logging.getLogger("strata.lake")

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("records_read", T.LongType()),
        T.StructField("rows_valid", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
# A file that is no longer read, the folder tree it belongs to, and the run that rewrote its other rows.
REPLACED_SCHEMA = "root STRING, file STRING, run STRING"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataclass
class Lake:
    spark: SparkSession
    root: str

    def zone(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def ledger_path(self) -> str:
        return self.zone("_ledger")

    def ledger(self) -> DataFrame:
        if path_exists(self.spark, self.ledger_path):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def replaced_files(self) -> DataFrame:
        """Files whose rows were rewritten elsewhere. Nothing reads them any more, so they can be deleted."""
        path = self.zone("_replaced")
        if path_exists(self.spark, path):
            return self.spark.read.schema(REPLACED_SCHEMA).parquet(path)
        return self.spark.createDataFrame([], REPLACED_SCHEMA)

    def replace_files(self, root: str, files: list[str], rows: DataFrame, partition_by: list[str]) -> None:
        """Read ``rows`` from now on in place of ``files``, which are files of the folder tree ``root``."""
        run = new_version()
        rows.write.partitionBy(*partition_by).parquet(f"{root}.rewritten/run={run}")
        listed = self.spark.createDataFrame([(root, f, run) for f in files], REPLACED_SCHEMA)
        listed.repartition(1).write.mode("append").parquet(self.zone("_replaced"))

    def scan(self, root: str, schema: T.StructType | None = None, fmt: str = "parquet", place: bool = False) -> DataFrame:
        """All rows of a folder tree, without those of replaced files.

        With ``place``, ``__file`` and ``__row`` tell each row's Parquet file and its position there, from 0.
        """

        def files_of(path: str, given: T.StructType | None) -> DataFrame:
            reader = self.spark.read.format(fmt)
            found = (reader.schema(given) if given else reader).load(path)
            row = [F.col("_metadata.row_index").alias("__row")] if place else []
            return found.select("*", F.col("_metadata.file_path").alias("__file"), *row)

        rows = files_of(root, schema)
        replaced = self.replaced_files().where(F.col("root") == root)
        if not replaced.isEmpty():
            if path_exists(self.spark, f"{root}.rewritten"):
                plain = T.StructType([*rows.drop("__file", "__row").schema.fields, T.StructField("run", T.StringType())])
                rewritten = files_of(f"{root}.rewritten", plain)
                rows = rows.unionByName(rewritten.join(replaced.select("run").distinct(), "run", "left_semi").drop("run"))
            rows = rows.join(replaced.select(F.col("file").alias("__file")), "__file", "left_anti")
        return rows if place else rows.drop("__file")

    def open(self, path: str, fmt: str = "parquet") -> DataFrame:
        """The snapshot at a path of the ledger. One of a bulk run is a part of that run's folder tree."""
        if "/_bulk/" not in path:
            return self.scan(path, fmt=fmt)
        root, parts = path.split("/_bulk/")
        folders = dict(part.split("=", 1) for part in parts.split("/"))
        own = self.spark.read.format(fmt).load(path).schema
        rows = self.scan(f"{root}/_bulk", T.StructType([*own.fields, *[T.StructField(f, T.StringType()) for f in folders]]), fmt)
        for name, value in folders.items():
            rows = rows.where(F.col(name) == value)
        return rows.select(*own.names)

    def record(self, rows: DataFrame) -> None:
        """Append ledger rows (columns of LEDGER_SCHEMA; missing ones are NULL).

        They are made in tasks of their own; one more task puts them into a single file.
        """
        cols = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in LEDGER_SCHEMA.fields
        ]
        rows.select(*cols).repartition(1).write.mode("append").parquet(self.ledger_path)

    def write_snapshot(
        self,
        df: DataFrame,
        zone: str,
        dataset: str,
        fmt: str = "parquet",
        partition_by: list[str] | None = None,
        mode: str = "errorifexists",
        options: dict | None = None,
        run_ts: datetime | None = None,
        counts: dict | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``dataset`` in ``zone``; record it; return its path.

        The row count is observed on the write itself rather than by a second scan.
        """
        from pyspark.sql import Observation

        version = new_version()
        path = f"{self.zone(zone)}/{dataset}/{version}"
        obs = Observation(f"write_{zone}_{dataset}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        w = observed.write.format(fmt).mode(mode).options(**(options or {}))
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
        written = int(obs.get["rows"])
        extra = dict(counts or {})
        row = {
            "zone": zone,
            "dataset": dataset,
            "load_id": extra.pop("load_id", None),
            "version": version,
            "path": path,
            "format": fmt,
            "run_ts": run_ts or datetime.now(timezone.utc),
            "rows_written": written,
            "column_count": len(df.columns),
            **extra,
        }
        self.record(self.spark.createDataFrame([tuple(row.get(c) for c in LEDGER_COLUMNS)], LEDGER_SCHEMA))
        log.info("wrote %s rows to %s", written, path)
        return path

    def snapshots(self, zone: str, dataset: str | None = None) -> DataFrame:
        led = self.ledger().where(F.col("zone") == zone)
        if dataset is not None:
            led = led.where(F.col("dataset") == dataset)
        return led

    def latest_path(self, zone: str, dataset: str, as_of: datetime | None = None) -> str:
        """Path of the newest snapshot, or of the newest one written at or before ``as_of``."""
        known = self.snapshots(zone, dataset)
        if as_of is not None:
            known = known.where(F.col("run_ts") <= F.lit(as_of))
        rows = known.orderBy(F.col("run_ts").desc(), F.col("version").desc()).select("path").limit(1).collect()
        if not rows:
            raise LookupError(f"no {zone} snapshot of {dataset}" + (f" as of {as_of}" if as_of else ""))
        return rows[0]["path"]

    def read_latest(self, zone: str, dataset: str, fmt: str = "parquet") -> DataFrame:
        return self.open(self.latest_path(zone, dataset), fmt)

    def read_as_of(self, zone: str, dataset: str, as_of: datetime, fmt: str = "parquet") -> DataFrame:
        return self.open(self.latest_path(zone, dataset, as_of), fmt)

    def read_version(self, zone: str, dataset: str, version: str) -> DataFrame:
        """The snapshot that the ledger lists under ``version``."""
        found = self.snapshots(zone, dataset).where(F.col("version") == version).select("path", "format").first()
        if found is None:
            raise LookupError(f"no {zone} snapshot {version} of {dataset}")
        return self.open(found["path"], found["format"])

    def read_all(self, zone: str, dataset: str) -> DataFrame:
        """All Parquet snapshots as one table, united by column name.

        A column that a snapshot lacks is NULL in its rows. A column whose type differs between
        snapshots gets the narrowest type that holds all of them, as Spark widens types in a union.
        """
        known = self.snapshots(zone, dataset).where("format = 'parquet'").select("path").distinct().orderBy("path").collect()
        if not known:
            raise LookupError(f"no {zone} snapshot of {dataset}")
        rows = self.open(known[0]["path"])
        for row in known[1:]:
            rows = rows.unionByName(self.open(row["path"]), allowMissingColumns=True)
        return rows
