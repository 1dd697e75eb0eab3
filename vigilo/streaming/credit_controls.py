"""Credit-register controls kept current while message files arrive.

Messages land in a folder as Parquet files of one or more whole messages
(``file_name`` as a column or as a ``file_name=...`` partition).  A
Structured Streaming query picks up new files in micro-batches; the file
source's checkpoint records which files each batch took, so a stopped query
resumes where it left off and no file is counted twice.

Each micro-batch writes two small outputs, both keyed by the batch id so that
a batch replayed after a failure overwrites its own earlier attempt:

* additive partials per ``report_dt`` (observation counts, amount sums and
  rejected-value counts), and
* the distinct ``(report_dt, instrmnt_id)`` pairs of the instrument dataset,
  so that control 2 stays an exact distinct count over every file seen.

The current controls are the partials summed per month plus the distinct
count over the stored pairs; both reads are ordinary distributed
aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.numbers import MONEY
from ..plans import credit

OBS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("dataset_type", T.StringType()),
    T.StructField("obs_no", T.LongType()),
    T.StructField("cp_id", T.StringType()),
    T.StructField("instrmnt_id", T.StringType()),
    T.StructField("otstndng_nmnl_amnt", T.StringType()),
    T.StructField("accrd_intrst", T.StringType()),
    T.StructField("report_dt", T.DateType()),
])

ADDITIVE = (1, 3, 4, 5, 6, 7)


def _partials(batch: DataFrame) -> DataFrame:
    aggs = {n: (v, r) for n, v, r in credit.control_aggregates()}
    return batch.groupBy("report_dt").agg(
        *[aggs[n][0].cast("decimal(38,6)").alias(f"v{n}") for n in ADDITIVE],
        *[aggs[n][1].cast("bigint").alias(f"r{n}") for n in ADDITIVE])


def _instrument_keys(batch: DataFrame) -> DataFrame:
    rows = batch.where(credit.dataset_is(credit.INSTRUMENT) & credit.filled("instrmnt_id"))
    return rows.select("report_dt", "instrmnt_id").distinct()


def process_batch(state_dir: str):
    """The ``foreachBatch`` function: write this batch's partials and keys."""
    def run(batch: DataFrame, batch_id: int) -> None:
        _partials(batch).write.mode("overwrite").parquet(f"{state_dir}/partials/batch={batch_id}")
        _instrument_keys(batch).write.mode("overwrite").parquet(f"{state_dir}/instruments/batch={batch_id}")
    return run


def start(spark: SparkSession, landing_dir: str, state_dir: str, available_now: bool = True,
          files_per_batch: int | None = None) -> StreamingQuery:
    """Start (or resume) the stream from ``landing_dir``; state under ``state_dir``.

    Every batch has a fixed cost, so ``files_per_batch`` should be high where
    files are small; without it, a batch takes all new files.
    """
    reader = spark.readStream.schema(OBS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(process_batch(state_dir))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_controls(spark: SparkSession, state_dir: str) -> DataFrame:
    """The seven controls per ``report_dt`` over every file processed so far."""
    partial_schema = "report_dt date, " + ", ".join(
        [f"v{n} decimal(38,6)" for n in ADDITIVE] + [f"r{n} bigint" for n in ADDITIVE])
    partials = spark.read.schema(partial_schema).parquet(f"{state_dir}/partials")
    sums = partials.groupBy("report_dt").agg(
        *[F.sum(f"v{n}").alias(f"v{n}") for n in ADDITIVE],
        *[F.sum(f"r{n}").alias(f"r{n}") for n in ADDITIVE])
    keys = spark.read.schema("report_dt date, instrmnt_id string").parquet(f"{state_dir}/instruments")
    distinct = keys.groupBy("report_dt").agg(F.count_distinct("instrmnt_id").alias("v2"))
    joined = sums.join(distinct, "report_dt", "full_outer")
    rows = []
    for n in range(1, 8):
        value = F.coalesce(F.col(f"v{n}"), F.lit(0))
        rejected = F.coalesce(F.col(f"r{n}"), F.lit(0)) if n in ADDITIVE else F.lit(0)
        rows.append(F.struct(F.lit(n).alias("control"), value.cast(MONEY).alias("value"),
                             rejected.cast("bigint").alias("rejected")))
    return (joined.select("report_dt", F.explode(F.array(*rows)).alias("c"))
            .select("report_dt", "c.control", "c.value", "c.rejected"))


def run_until_caught_up(spark: SparkSession, landing_dir: str, state_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Process every file present now (resuming from the checkpoint) and
    return the current controls."""
    query = start(spark, landing_dir, state_dir, available_now=True, files_per_batch=files_per_batch)
    query.awaitTermination()
    return current_controls(spark, state_dir)
