"""Table scans: the input tables of a data folder and snapshot selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``, stored as ``{name}.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def snapshot_scan(df: DataFrame, report_dt=None, snapshot_dt=None,
                  granularity: str | None = None) -> DataFrame:
    """Rows of one version of one period, chosen by equality.

    Filters on whichever of ``report_dt``, ``snapshot_dt`` and
    ``report_granularity`` are given.  Dates are literals, so the filter is
    pushed into the Parquet scan and prunes date partitions.
    """
    cond = F.lit(True)
    if report_dt is not None:
        cond = cond & (F.col("report_dt") == F.lit(as_date(report_dt)))
    if snapshot_dt is not None:
        cond = cond & (F.col("snapshot_dt") == F.lit(as_date(snapshot_dt)))
    if granularity is not None:
        cond = cond & (F.col("report_granularity") == F.lit(granularity))
    return df.where(cond)


def sql_source(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run a caller's SQL with named ``:markers`` bound to values, each as the type it is given in."""
    return spark.sql(text, args=params)
