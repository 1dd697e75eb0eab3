"""Text documents that are each one file, written by Spark in a given order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from . import files

# Characters that XML 1.0 cannot hold, not even as a reference.
NOT_XML = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def xml_text(value: Column) -> Column:
    return F.regexp_replace(value, NOT_XML, "")


def ascii_xml(markup: Column) -> Column:
    """Markup with every other character as a reference, so that it reads alike in all encodings that extend ASCII."""
    referred = F.array_join(F.transform(F.split(markup, ""), lambda c: F.when(F.ascii(c) < 128, c).otherwise(
        F.concat(F.lit("&#"), F.ascii(c).cast("string"), F.lit(";")))), "")
    return F.when(markup.rlike(r"[^\x00-\x7F]"), referred).otherwise(markup)


def write_documents(rows: DataFrame, path: str, name: str, order: Sequence[str],
                    line: Callable[[WindowSpec], Column]) -> None:
    """Write one file ``{path}/{name}`` per value of the column ``name``, with one line of text per row in ``order``.

    ``line`` gets the window over a document's rows, for lines that depend on
    their neighbours. The lines of a document are made by many tasks and then
    streamed to its file by one, sorted on disk where memory is short.
    """
    spark = rows.sparkSession
    # A number and not the name is the partition column: Spark would sort again by a text.
    numbered = rows.withColumn("_document", F.xxhash64(name))
    names = {row[0]: row[1] for row in numbered.select("_document", name).distinct().collect()}
    if any(not n or "/" in n for n in names.values()):
        raise ValueError("a document name is missing or is no file name")
    places = Window.partitionBy("_document").orderBy(*order)
    # Creating a file costs more than its text where documents are small, so they are spread by number and not by size.
    tasks = max(1, min(len(names), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    (numbered.repartition(tasks, "_document").sortWithinPartitions("_document", *order)
     .select("_document", line(places).alias("value"))
     .write.mode("errorifexists").partitionBy("_document").text(f"{path}/_parts"))
    parts = (uri.rsplit("/", 2)[1:] for uri in files.list_files(spark, f"{path}/_parts"))
    files.rename_all(spark, path, {f"_parts/{folder}/{part}": names[int(folder.removeprefix("_document="))] for folder, part in parts})
