"""The state of one reporting month: every validation suite in one job, one line per return.

The month's slice of each large table is written once, and all suites over that
table read the slice.  Suites run side by side; one that fails, or whose table
is missing, is reported with its error while the others still give their
verdicts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks as C
from ..session import run_dir
from ..sources import files
from ..sources.tables import read_table, snapshot_scan
from . import defaults, instruments, ledger, payment_records, payments, securities

RESULT = ("check_id", "kind", "passed")
STATUS = "return string, status string, checks bigint, failed_checks array<string>, unknown_checks array<string>, error string"


@dataclass(frozen=True)
class Month:
    report_dt: object = defaults.REPORT_DT
    snapshot_dt: object = defaults.SNAPSHOT_DT
    entity: str = defaults.ENTITY
    period: str = defaults.PERIOD


def suites_of(table: Callable[[str], DataFrame], month: Month) -> dict[str, Callable[[], DataFrame]]:
    """Each return's suite as a function that plans its results; ``table`` gives the month's rows of a table."""
    at = (month.report_dt, month.snapshot_dt)

    def month_end() -> DataFrame:
        found = ledger.ledger_check_summary_of(table("ledger_entries"), table("gl_accounts"), table("ledger_parties"), month.report_dt)
        return found.select(F.col("check").alias("check_id"), F.lit("check").alias("kind"), "passed")

    return {
        "securities records": lambda: securities.securities_suite_of(table("slot_records"), *at),
        "payment records": lambda: payment_records.payment_records_suite_of(table("slot_records"), *at),
        **{f"payment table {number}": lambda number=number: payments.payment_suite_of(
            table("payment_figures"), number, *at, month.entity, month.period) for number in ("1", "2", "4a", "5a", "9")},
        "instrument activity": lambda: instruments.instrument_suite_of(table("instrument_activity"), *at, month.entity),
        "month-end subledger": month_end,
    }


def status_of(results: DataFrame) -> DataFrame:
    """One line per return from all its results: the worst verdict, and which checks failed or are unknown."""
    is_check = F.col("kind") == "check"

    def listed(condition) -> F.Column:
        return F.array_sort(F.collect_list(F.when(is_check & condition, F.col("check_id"))))

    lines = results.groupBy("return").agg(F.count_if(is_check).alias("checks"), listed(~F.col("passed")).alias("failed_checks"),
                                          listed(F.col("passed").isNull()).alias("unknown_checks"))
    status = (F.when(F.col("checks") == 0, "N/A").when(F.size("failed_checks") > 0, "FAIL")
              .when(F.size("unknown_checks") > 0, "UNKNOWN").otherwise("PASS"))
    return lines.select("return", status.alias("status"), "checks", "failed_checks", "unknown_checks", F.lit(None).cast("string").alias("error"))


def run_suites(spark: SparkSession, suites: Mapping[str, Callable[[], DataFrame]], path: str) -> DataFrame:
    """Run every suite, write its results below ``path`` and return one status line per suite, in their order."""
    def run(number: int, name: str) -> str | None:
        try:
            suites[name]().select(F.lit(name).alias("return"), *RESULT).write.mode("errorifexists").parquet(f"{path}/results/{number}")
        except Exception as error:  # whatever stops one suite is its status, not the end of the job
            return f"{type(error).__name__}: {error}".splitlines()[0]
        return None

    errors = files.run_all([lambda n=n, name=name: run(n, name) for n, name in enumerate(suites)])
    lines = spark.createDataFrame([(name, "ERROR", 0, [], [], error) for name, error in zip(suites, errors, strict=True) if error], STATUS)
    written = [f"{path}/results/{n}" for n, error in enumerate(errors) if not error]
    if written:
        lines = lines.unionByName(status_of(spark.read.parquet(*written)))
    order = F.array_position(F.array(*map(F.lit, suites)), F.col("return"))
    lines.coalesce(1).sortWithinPartitions(order).write.mode("errorifexists").parquet(f"{path}/status")
    return spark.read.parquet(f"{path}/status").orderBy(order)


def reporting_month_status(spark: SparkSession, data_dir: str, month: Month = Month(), out_dir: str | None = None) -> DataFrame:
    """One line per return: status (PASS, FAIL, UNKNOWN, N/A or ERROR), number of checks, and the failed ones by their IDs."""
    folder = out_dir or run_dir(spark, "reporting_month_status")

    def slice_month(name: str) -> None:
        rows = snapshot_scan(read_table(spark, data_dir, name), month.report_dt, month.snapshot_dt)
        rows.write.mode("errorifexists").parquet(f"{folder}/slices/{name}.parquet")

    sliced = ("slot_records", "payment_figures", "instrument_activity")

    def attempt(name: str) -> Exception | None:
        try:
            slice_month(name)
        except Exception as error:  # kept for the suites that need the table
            return error
        return None

    failed = dict(zip(sliced, files.run_all([lambda name=name: attempt(name) for name in sliced]), strict=True))

    def table(name: str) -> DataFrame:
        if failed.get(name):
            raise failed[name]
        return read_table(spark, f"{folder}/slices" if name in failed else data_dir, name)

    return run_suites(spark, suites_of(table, month), folder)
