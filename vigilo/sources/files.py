"""File sources and sinks: text tables, key lists, exports, bundles, reports.

Writers run as Spark jobs: every executor writes its own part files, and the
driver only touches file-system metadata (listing and renaming folders).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import normalize_code

# CSV options that keep every value exactly as stored: no trimming of padding
# spaces, UTF-8, header line, null written as an empty field.
EXACT_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}


# Independent outputs of one job are submitted from this many driver threads
# at once, so small writes share the executors instead of queueing.
CONCURRENT_WRITES = 4
# A rename mostly waits for the file system.
CONCURRENT_RENAMES = 16


def run_all(actions: Sequence[Callable[[], object]], workers: int = CONCURRENT_WRITES) -> list:
    """Run independent Spark actions from a few driver threads; results in order.

    The first failure is raised once every started action has finished.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
    return [f.result() for f in futures]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def rename_all(spark: SparkSession, folder: str, names: Mapping[str, str]) -> None:
    """Rename many files within ``folder``, from old to new relative path, several at once."""
    fs, _ = _fs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(pair: tuple[str, str]) -> None:
        src, dst = pair
        if not fs.rename(path(f"{folder}/{src}"), path(f"{folder}/{dst}")):
            raise OSError(f"could not rename {folder}/{src} to {dst}")

    with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
        for _ in pool.map(move, names.items()):
            pass


def list_files(spark: SparkSession, path: str) -> list[str]:
    """The URIs of the files that Spark reads from the folder ``path``, those without content included."""
    return spark.read.format("binaryFile").load(path).inputFiles()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file (a pointer or a manifest) on the driver."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small driver-side text (a manifest or a summary) as one file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_table(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited text with a header; every column stays a string."""
    return (spark.read.option("header", "true").option("sep", sep)
            .option("inferSchema", "false").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))


def sniff_delimiter(header_line: str) -> str:
    counts = {d: header_line.count(d) for d in (",", ";", "\t", "|")}
    best = max(counts, key=counts.get)
    return best if counts[best] else ","


def read_key_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Distinct normalised keys of one column of a delimited file.

    The delimiter is sniffed from the header line and the column is found
    ignoring case.  Blank and null keys are dropped.
    """
    header = spark.read.text(path).limit(1).collect()
    if not header:
        raise ValueError(f"key list {path} is empty")
    sep = sniff_delimiter(header[0][0])
    table = read_text_table(spark, path, sep)
    match = [c for c in table.columns if c.strip().lower() == column.strip().lower()]
    if not match:
        raise KeyError(f"column {column!r} not found in {path}: {table.columns}")
    key = normalize_code(F.col(f"`{match[0]}`"))
    return table.select(key.alias("key")).where(F.col("key").isNotNull() & (F.col("key") != "")).distinct()


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**EXACT_CSV).csv(path)


def export_partitions(df: DataFrame, name_col, path: str) -> None:
    """Write one CSV folder per distinct value of ``name_col`` in one pass.

    Every column of ``df`` is kept in the files (the partition column is a
    copy), and each ``_export=NAME`` folder is renamed to ``NAME``.
    """
    spark = df.sparkSession
    (df.withColumn("_export", name_col).write.mode("errorifexists")
       .partitionBy("_export").options(**EXACT_CSV).csv(path))
    for folder in list_dirs(spark, path):
        if folder.startswith("_export="):
            rename(spark, f"{path}/{folder}", f"{path}/{folder[len('_export='):]}")


def stage_once(df: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """Save a narrow copy of ``df`` below ``path`` unless a complete one is already there.

    Every attempt writes to a folder of its own, and only complete copies are
    read, so a write that broke off never passes for the snapshot.
    """
    spark = df.sparkSession
    copies = sorted(list_dirs(spark, path)) if path_exists(spark, path) else []
    complete = next((copy for copy in copies if path_exists(spark, f"{path}/{copy}/_SUCCESS")), None)
    if complete is None:
        complete = f"copy-{uuid.uuid4().hex}"
        df.select(*columns).write.mode("errorifexists").parquet(f"{path}/{complete}")
    return spark.read.parquet(f"{path}/{complete}")


def write_result(df: DataFrame, order: str, path: str) -> DataFrame:
    """Write a result table as CSV with a header, in ``order``, and return it as written."""
    df.orderBy(order).write.mode("errorifexists").options(**EXACT_CSV).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**EXACT_CSV).csv(path).orderBy(order)


def write_bundle(tables: Mapping[str, DataFrame | T.StructType | None], path: str,
                 fmt: str = "parquet") -> DataFrame:
    """Write an ordered bundle of named tables and a manifest.

    A value may be a DataFrame (written as a dataset), a ``StructType``
    (an empty placeholder with that header) or ``None`` (a placeholder without
    columns, recorded in the manifest only).  The manifest has one row per
    table: ``position, name, columns, rows`` and is returned.
    """
    if not tables:
        raise ValueError("a bundle needs at least one table")
    spark = next(v for v in tables.values() if isinstance(v, DataFrame)).sparkSession \
        if any(isinstance(v, DataFrame) for v in tables.values()) else SparkSession.getActiveSession()
    options = EXACT_CSV if fmt == "csv" else {}

    def write_one(pos: int, name: str, table) -> tuple:
        target = f"{path}/{pos:02d}_{safe_name(name)}"
        if isinstance(table, DataFrame):
            table.write.mode("errorifexists").format(fmt).options(**options).save(target)
            rows = spark.read.format(fmt).options(**options).load(target).count()
            return pos, name, json.dumps(table.columns), rows
        if isinstance(table, T.StructType):
            spark.createDataFrame([], table).write.mode("errorifexists").format(fmt).options(**options).save(target)
            return pos, name, json.dumps(table.fieldNames()), 0
        return pos, name, json.dumps([]), 0

    entries = run_all([lambda p=pos, n=name, t=table: write_one(p, n, t)
                       for pos, (name, table) in enumerate(tables.items(), start=1)])
    manifest = spark.createDataFrame(entries, "position int, name string, columns string, rows bigint")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{path}/_manifest")
    return spark.read.json(f"{path}/_manifest", schema="position int, name string, columns string, rows bigint")


def safe_name(name: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in name)


def write_report(parts: Mapping[str, DataFrame], path: str, run_at: dt.datetime | None = None) -> str:
    """Write a time-stamped report: each named part as Parquet and CSV.

    Returns the folder of this run, ``{path}/run_at=YYYYMMDDTHHMMSS``.
    """
    stamp = (run_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S")
    folder = f"{path}/run_at={stamp}"

    def write_one(name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        written = df.sparkSession.read.parquet(f"{folder}/{name}")
        written.write.mode("errorifexists").options(**EXACT_CSV).csv(f"{folder}/{name}_csv")

    run_all([lambda n=name, d=df: write_one(n, d) for name, df in parts.items()])
    return folder
