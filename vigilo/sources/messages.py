"""Statistical XML messages read as DataFrames of observations.

Supervisor messages (submissions and feedback) carry one ``Obs`` element per
observation, its values in attributes, grouped into data sets.

``read_observations`` is enough where only the observations count.
``read_messages`` also gives the data set around each one and its position in
its file, and reports files that are no complete messages.  It reads a message
as text that is split at ``<``, which XML allows nowhere but before a tag.  So
Spark can divide a large file into blocks, and what an observation needs to know
of earlier blocks, one data set and one number, is carried over afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_dir
from . import files
from .documents import write_documents, xml_text

MESSAGE = "http://www.sdmx.org/resources/sdmxml/schemas/v2_1/message"
INSTANCE = "http://www.w3.org/2001/XMLSchema-instance"
HEAD = (f'<?xml version="1.0" encoding="UTF-8"?>\n<message:StructureSpecificData xmlns:message="{MESSAGE}" '
        f'xmlns:xsi="{INSTANCE}">\n')
READ_ENCODINGS = ("UTF-8", "US-ASCII", "ASCII")
# A tag up to its end; a ">" inside quotes does not end it.
TAG = r"""^((?:[^"'>]++|"[^"]*+"|'[^']*+')++)>"""


def read_observations(spark: SparkSession, paths: str | Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Every ``Obs`` of the messages at ``paths``, one column per attribute.

    Adds ``file_name``, the message each observation came from.
    """
    schema = T.StructType([T.StructField(f"_{a}", T.StringType()) for a in attributes])
    obs = (spark.read.format("xml").option("rowTag", "Obs").option("ignoreNamespace", "true")
           .schema(schema).load(paths if isinstance(paths, str) else list(paths)))
    return obs.select(*[F.col(f"_{a}").alias(a) for a in attributes],
                      F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"))


def write_observations(obs: DataFrame, path: str, root: str = "DataSet") -> None:
    """Write rows as ``Obs`` elements whose attributes are the row's columns."""
    (obs.select(*[F.col(c).cast("string").alias(f"_{c}") for c in obs.columns])
        .write.mode("errorifexists").format("xml").option("rowTag", "Obs").option("rootTag", root)
        .save(path))


def write_messages(obs: DataFrame, path: str, attributes: Sequence[str]) -> None:
    """Write one message file per ``file_name``, its observations in the order of ``obs_no``.

    Neighbours with the same ``dataset_type`` share a data set.  A null value is
    an absent attribute; characters that XML cannot hold are dropped.
    """
    def line(places) -> Column:
        first = F.row_number().over(places) == 1
        opens = first | ~F.col("dataset_type").eqNullSafe(F.lag("dataset_type").over(places))
        values = F.struct(*[xml_text(F.col(a).cast("string")).alias(f"_{a}") for a in attributes])
        tag = F.to_xml(F.struct(xml_text(F.col("dataset_type")).alias("_type")), {"rowTag": "DataSet"})
        dataset = F.when(F.col("dataset_type").isNull(), "<message:DataSet>\n").otherwise(
            F.regexp_replace(tag, "^<DataSet (.*)/>$", "<message:DataSet xsi:$1>\n"))
        return F.concat(
            F.when(first, HEAD).when(opens, "</message:DataSet>\n").otherwise(""),
            F.when(opens, dataset).otherwise(""),
            F.to_xml(values, {"rowTag": "Obs"}),
            F.when(F.lead(F.lit(1)).over(places).isNull(), "\n</message:DataSet>\n</message:StructureSpecificData>").otherwise(""))

    write_documents(obs, path, "file_name", ["obs_no"], line)


def _tags(spark: SparkSession, path: str, attributes: Sequence[str]) -> DataFrame:
    """One row per tag in ``path``, with its place, what it opens or closes, and its attributes."""
    value = F.col("value")
    read = spark.read.option("lineSep", "<").text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"))
    tag = F.regexp_extract(value, TAG, 1)
    closing, special = value.startswith("/"), value.rlike("^[?!]")
    step = F.when(special | tag.rlike(r"/\s*$"), 0).when(closing, -1).otherwise(1)
    element = F.substring_index(F.regexp_extract(tag, r"^/?([^\s/]+)", 1), ":", -1)
    wanted = element.isin("Obs", "DataSet") & ~closing
    schema = T.StructType([T.StructField(f"_{a}", T.StringType()) for a in (*attributes, "type", "corrupt")])
    content = F.concat(F.lit("<e"), F.regexp_replace(tag, r"^[^\s/]+|/\s*$", ""), F.lit("/>"))
    parsed = F.from_xml(content, schema, {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true",
                                          "columnNameOfCorruptRecord": "_corrupt"})
    encoding = F.upper(F.regexp_extract(value, r"""^\?xml\s[^>]*encoding\s*=\s*["']([^"']+)""", 1))
    # The text before the first tag comes as a row of its own.
    return read.where(~value.rlike(r"^[\s\x{FEFF}]*$")).select(
        "path", "block", "at", element.alias("element"), closing.alias("closing"), step.alias("step"), (tag == "").alias("broken"),
        F.when(encoding != "", encoding).alias("encoding"), F.when(wanted, parsed).alias("found"))


def _faults(spark: SparkSession, path: str, tags: DataFrame) -> DataFrame:
    """(path, reason) of every file below ``path`` that is no complete message."""
    per_element = tags.groupBy("path", "element").agg(
        F.sum("step").alias("left_open"), F.max("encoding").alias("encoding"),
        F.bool_or(F.col("broken") | F.col("found._corrupt").isNotNull()).alias("broken"))
    per_file = per_element.groupBy("path").agg(F.bool_or(F.col("left_open") != 0).alias("left_open"), F.bool_or("broken").alias("broken"),
                                               F.max("encoding").alias("encoding"))
    # Files without content have no tags.
    listed = spark.createDataFrame([(uri,) for uri in files.list_files(spark, path)], "listed string")
    # The list has "file:///a" where rows have "file:/a".
    same = F.regexp_replace("listed", ":/+", ":/") == F.regexp_replace("path", ":/+", ":/")
    reason = (F.when(F.col("broken").isNull(), "the file is empty")
              .when(~F.col("encoding").isin(*READ_ENCODINGS), F.concat(F.lit("its encoding is "), "encoding"))
              .when(F.col("broken"), "a tag is malformed or cut off")
              .when(F.col("left_open"), "its elements are not closed in pairs"))
    return listed.join(per_file, same, "left").select(F.coalesce("path", "listed").alias("path"), reason.alias("reason")).where("reason is not null")


def read_messages(spark: SparkSession, path: str, attributes: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The observations of all message files in the folder ``path``, and the files that could not be read.

    Observations have ``file_name``, ``dataset_type`` (of the data set around
    them, null outside of one), ``obs_no`` (their position in the file, from 0)
    and one text column per attribute: null if absent, else exactly as sent.
    The second table holds ``file_name`` and ``reason``; such files give no
    observations at all.  Comments must not hold tags.
    """
    stored = f"{run_dir(spark, 'messages')}/tags"
    _tags(spark, path, attributes).write.parquet(stored)
    tags = spark.read.parquet(stored)
    faults = _faults(spark, path, tags)

    is_obs = (F.col("element") == "Obs") & ~F.col("closing")
    # A closed data set hands on null, in a struct that is none itself.
    dataset = F.when(F.col("element") == "DataSet", F.struct(F.when(~F.col("closing"), F.col("found._type")).alias("type")))
    marks = tags.where(is_obs | (F.col("element") == "DataSet")).select("path", "block", "at", "found", is_obs.alias("is_obs"), dataset.alias("dataset"))
    blocks = marks.groupBy("path", "block").agg(F.count_if("is_obs").alias("n"), F.max_by("dataset", F.when(F.col("dataset").isNotNull(), F.col("at"))).alias("dataset"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("obs_before"),
                            F.last("dataset", ignorenulls=True).over(earlier).alias("open_before"))
    so_far = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = marks.withColumns({"n": F.count_if("is_obs").over(so_far), "dataset": F.last("dataset", ignorenulls=True).over(so_far)})
    obs = placed.where("is_obs").join(carried, ["path", "block"]).join(faults, "path", "left_anti")
    return obs.select(_file_name().alias("file_name"), F.coalesce("dataset", "open_before")["type"].alias("dataset_type"),
                      (F.col("obs_before") + F.col("n") - 1).alias("obs_no"),
                      *[F.col(f"found._{a}").alias(a) for a in attributes]), faults.select(_file_name().alias("file_name"), "reason")


def _file_name() -> Column:
    """The last part of ``path``, which Spark gives as a URI."""
    return F.url_decode(F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")))
