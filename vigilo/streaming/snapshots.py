"""Current payment figures, maintained by merging delivered snapshots.

A cell is one figure's coordinates (entity, period, table, item code and the
dimension columns, plus ``report_dt``), with null equal to null.  For each
cell only its latest ``snapshot_dt`` counts.

A snapshot arrives in deliveries.  Rows of one delivery are summed per cell, even
if its files are merged at different times.  A snapshot delivered again
is counted once: of several deliveries of a cell's snapshot the one with most
rows is taken.  So the order of arrival, its division into batches and repeated
deliveries do not change the result.

The table is stored as numbered versions in a folder.  A merge writes only the
months (``report_dt``) that were delivered, then a list that says which version
holds each month, and only then moves a small pointer file.  A job lost midway
leaves the previous version current; a streaming batch replayed after a failure
rewrites the same version number from the same base.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.numbers import MONEY
from ..sources import files

CELL = ("entidad", "periodo", "cuadro", "epigrafe", "geo", "pais_terminal", "desglose_regimen",
        "instrumento_pago", "mcc", "report_dt")
COLUMNS = (*CELL, "snapshot_dt", "num_operaciones", "importe")

CURRENT_SCHEMA = T.StructType([
    *[T.StructField(c, T.LongType() if c == "epigrafe" else T.DateType() if c == "report_dt" else T.StringType())
      for c in CELL],
    T.StructField("snapshot_dt", T.DateType()),
    T.StructField("num_operaciones", T.LongType()),
    T.StructField("importe", T.DecimalType(38, 2)),
])


PARTS_SCHEMA = T.StructType([*CURRENT_SCHEMA, T.StructField("delivery", T.StringType()),
                             T.StructField("n_rows", T.LongType())])
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def merge(parts: DataFrame, delivered: DataFrame) -> DataFrame:
    """Add ``delivered`` rows, named by their column ``delivery``, to the sums per cell, snapshot and delivery.

    Only each cell's latest snapshot is kept.  The window sees one row per
    delivery of a cell, however many rows were delivered.
    """
    both = parts.unionByName(delivered.select(*COLUMNS, "delivery", F.lit(1).cast("long").alias("n_rows")))
    sums = both.groupBy(*CELL, "snapshot_dt", "delivery").agg(
        F.sum("num_operaciones").cast("bigint").alias("num_operaciones"),
        F.sum("importe").cast(MONEY).alias("importe"), F.sum("n_rows").alias("n_rows"))
    latest = F.max("snapshot_dt").over(Window.partitionBy(*CELL))
    return sums.withColumn("latest", latest).where(F.col("snapshot_dt").eqNullSafe(F.col("latest"))).select(
        *PARTS_SCHEMA.names)


def current(parts: DataFrame) -> DataFrame:
    """One row per cell: the sums of the fullest delivery of its latest snapshot."""
    fullest = F.max(F.struct("snapshot_dt", "n_rows", "num_operaciones", "importe")).alias("w")
    return parts.groupBy(*CELL).agg(fullest).select(*CELL, "w.snapshot_dt", "w.num_operaciones", "w.importe")


def current_of(figures: DataFrame) -> DataFrame:
    """The current figures of a table that holds each snapshot once."""
    sums = figures.groupBy(*CELL, "snapshot_dt").agg(
        F.sum("num_operaciones").cast("bigint").alias("num_operaciones"), F.sum("importe").cast(MONEY).alias("importe"))
    return current(sums.withColumn("n_rows", F.lit(1)))


class CurrentTable:
    """A versioned Parquet table below ``path`` with a pointer to the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _pointer(self) -> str:
        return f"{self.path}/_current"

    def version(self) -> int:
        if not files.path_exists(self.spark, self._pointer()):
            return 0
        text = files.read_text_file(self.spark, self._pointer()).strip()
        return int(text) if text else 0

    def _months(self, version: int) -> dict[str, int]:
        """Which version holds each month, as of ``version``."""
        return json.loads(files.read_text_file(self.spark, f"{self.path}/_months/{version}")) if version else {}

    def _parts(self, months: dict[str, int]) -> DataFrame:
        if not months:
            return self.spark.createDataFrame([], PARTS_SCHEMA)
        folders = [f"{self.path}/v={version}/report_dt={month}" for month, version in sorted(months.items())]
        return self.spark.read.schema(PARTS_SCHEMA).option("basePath", self.path).parquet(*folders).select(
            *PARTS_SCHEMA.names)

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.version() if version is None else version
        return current(self._parts(self._months(v))) if v else None

    def read_or_empty(self) -> DataFrame:
        table = self.read()
        return table if table is not None else self.spark.createDataFrame([], CURRENT_SCHEMA)

    def merge(self, delivered: DataFrame, version: int | None = None) -> int:
        """Merge ``delivered`` into the version before ``version`` and publish it.

        Without ``version`` the next number is taken.  Rows without a column
        ``delivery`` are one complete delivery.  Months that were not delivered
        keep their files.
        """
        target = (self.version() + 1) if version is None else version
        if "delivery" not in delivered.columns:
            delivered = delivered.withColumn("delivery", F.lit(f"merge {target}"))
        months = self._months(target - 1)
        touched = [NO_MONTH if row.report_dt is None else row.report_dt.isoformat()
                   for row in delivered.select("report_dt").distinct().collect()]
        base = self._parts({month: months[month] for month in touched if month in months})
        merge(base, delivered).write.mode("overwrite").partitionBy("report_dt").parquet(f"{self.path}/v={target}")
        files.write_text_file(self.spark, f"{self.path}/_months/{target}", json.dumps(months | dict.fromkeys(touched, target)))
        if target >= self.version():
            files.write_text_file(self.spark, self._pointer(), str(target))
        return target


def delivery_name(landing_dir: str) -> Column:
    """The folder a landed file lies in; a file directly in ``landing_dir`` is a delivery of its own."""
    path = F.col("_metadata.file_path")
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(folder == landing_dir.rstrip("/").rsplit("/", 1)[-1], F.substring_index(path, "/", -1)).otherwise(folder)


def start(spark: SparkSession, landing_dir: str, table_path: str, schema: T.StructType,
          available_now: bool = True) -> StreamingQuery:
    """Merge new files in ``landing_dir``, which has one folder per delivery, into the table.

    Batch ``n`` writes version ``n + 1`` from version ``n``, so a replayed
    batch recomputes exactly the version it wrote before.
    """
    table = CurrentTable(spark, table_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, version=batch_id + 1)

    landed = spark.readStream.schema(schema).parquet(landing_dir)
    writer = (landed.withColumn("delivery", delivery_name(landing_dir)).writeStream
              .foreachBatch(run).option("checkpointLocation", f"{table_path}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
