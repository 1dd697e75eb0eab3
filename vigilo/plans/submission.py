"""Quarterly large-exposure submission: write the XML, read it back, compare.

Position rows (one per borrower) become ``BA`` records of the supervisor's
layout, in element order:

``POS010`` period ``yyyy-MM``; ``POS015`` kind (``SA`` when the column is
absent); ``POS030`` lender number; ``POS040`` borrower number padded to 8,
omitted when null; ``POS050`` group number padded to 8, empty when null;
``POS051`` name fitted to 20 characters, omitted when null; ``POS090`` and
``POS091`` truncated integers, empty when null; ``POS093`` a decimal-comma
share; and the amounts nested as
``POS100{POS108, POS110{POS111{POS112}?, POS113{POS114}?}}`` in ``wert``
attributes, rounded half to even with invalid or null as 0.  An optional pair
appears when either member is non-null; ``POS110`` falls back to ``POS100``
only when the whole column is absent.

Everything is one document: the envelope with sender, creator and reporter, the
records sorted by group and borrower, and the ``BAS`` trailer of seven totals.
Spark's tasks turn the records into markup and one of them streams it to the
file.  Reading back uses an explicit all-text schema so numbers keep their
leading zeros, and an amount is its ``wert`` attribute or else its element text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import from_decimal_comma, to_decimal_comma
from ..functions.text import fit_width, zero_pad
from ..session import run_dir
from ..sources import files
from ..sources.documents import ascii_xml, write_documents, xml_text
from ..sources.tables import as_date
from . import defaults, exposures

AMOUNTS = ("POS100", "POS108", "POS110", "POS111", "POS112", "POS113", "POS114")
ENCODING = "ISO-8859-15"
ID_WIDTH = 8
NAME_WIDTH = 20

# Namespaces of the supervisor's format: the submission itself, and the parties in its envelope.
NAMESPACES = {"xmlns": "http://www.bundesbank.de/xmw/2019-03-31", "xmlns:bbk": "http://www.bundesbank.de/xmw/2010-12-31",
              "xmlns:xsd": "http://www.w3.org/2001/XMLSchema", "xmlns:xsi": "http://www.w3.org/2001/XMLSchema-instance"}
DOCUMENT = "submission.xml"


@dataclass(frozen=True)
class Party:
    """The bank and the person who answer for a submission; fields left as None are left out."""

    name: str | None = None
    street: str | None = None
    postcode: str | None = None
    city: str | None = None
    country: str | None = None
    salutation: str | None = None
    first_name: str | None = None
    last_name: str | None = None
    department: str | None = None
    phone: str | None = None
    email: str | None = None
    extranet_id: str | None = None

    def markup(self, element: str, lender: str) -> str:
        address = (("NAME", self.name), ("STRASSE", self.street), ("PLZ", self.postcode), ("ORT", self.city), ("LAND", self.country))
        contact = (("ANREDE", self.salutation), ("VORNAME", self.first_name), ("ZUNAME", self.last_name), ("ABTEILUNG", self.department),
                   ("TELEFON", self.phone), ("EMAIL", self.email), ("EXTRANET-ID", self.extranet_id))

        def elements(pairs) -> str:
            return "".join(f"<bbk:{tag}>{escape(value)}</bbk:{tag}>" for tag, value in pairs if value is not None)

        return (f"<bbk:{element}><KREDITGEBERNR>{escape(lender)}</KREDITGEBERNR>{elements(address)}"
                f"<bbk:KONTAKT>{elements(contact)}</bbk:KONTAKT></bbk:{element}>")


def positions_from_listing(listing: DataFrame) -> DataFrame:
    """Position rows from the monthly large-exposure listing (total row left out)."""
    rows = listing.where(F.col("counterparty_id") != exposures.TOTAL_ID)
    return rows.select(
        F.col("counterparty_id").alias("POS040"),
        F.coalesce("group_id", "counterparty_id").alias("POS050"),
        F.col("counterparty_name").alias("POS051"),
        F.col("pos100_total_exposure").alias("POS100"),
        F.col("pos111_debt_securities").alias("POS111"),
        F.col("pos112_debt_trading_book").alias("POS112"),
        F.col("pos113_equity").alias("POS113"),
        F.col("pos114_equity_trading_book").alias("POS114"))


def _amount(df: DataFrame, name: str) -> Column:
    """Rounded half to even; absent, null or invalid is 0."""
    if name not in df.columns:
        return F.lit(0).cast("bigint")
    value = F.col(name).cast("string").try_cast("decimal(38,6)")
    return F.coalesce(F.bround(value, 0).cast("bigint"), F.lit(0).cast("bigint"))


def _present(df: DataFrame, *names: str) -> Column:
    cols = [F.col(n).isNotNull() for n in names if n in df.columns]
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def _wert(value: Column, **children: Column) -> Column:
    return F.struct(value.cast("string").alias("_wert"), *[c.alias(k) for k, c in children.items()])


def submission_records(positions: DataFrame, period, lender: str) -> DataFrame:
    """``BA`` records of the submission, one per position row."""
    p = positions
    col = (lambda n: F.col(n) if n in p.columns else F.lit(None).cast("string"))
    pos110 = _amount(p, "POS110") if "POS110" in p.columns else _amount(p, "POS100")
    pair111 = F.when(_present(p, "POS111", "POS112"),
                     _wert(_amount(p, "POS111"), POS112=_wert(_amount(p, "POS112"))))
    pair113 = F.when(_present(p, "POS113", "POS114"),
                     _wert(_amount(p, "POS113"), POS114=_wert(_amount(p, "POS114"))))
    truncated = (lambda n: F.coalesce(col(n).cast("string").try_cast("decimal(38,6)").cast("bigint").cast("string"),
                                      F.lit("")))
    return p.select(
        F.lit(as_date(period).strftime("%Y-%m")).alias("POS010"),
        (F.coalesce(col("POS015"), F.lit("SA")) if "POS015" in p.columns else F.lit("SA")).alias("POS015"),
        F.lit(lender).alias("POS030"),
        F.when(col("POS040").isNotNull(), zero_pad(col("POS040"), ID_WIDTH)).alias("POS040"),
        F.coalesce(zero_pad(col("POS050"), ID_WIDTH), F.lit("")).alias("POS050"),
        F.when(col("POS051").isNotNull(), fit_width(col("POS051"), NAME_WIDTH)).alias("POS051"),
        truncated("POS090").alias("POS090"),
        truncated("POS091").alias("POS091"),
        to_decimal_comma(col("POS093"), 5).alias("POS093"),
        _wert(_amount(p, "POS100"), POS108=_wert(_amount(p, "POS108")),
              POS110=_wert(pos110, POS111=pair111, POS113=pair113)).alias("POS100"))


def flat_amounts(records: DataFrame) -> DataFrame:
    """The seven amounts of each record as columns (null where the element is absent)."""
    r = F.col("POS100")
    paths = {"POS100": r, "POS108": r["POS108"], "POS110": r["POS110"], "POS111": r["POS110"]["POS111"],
             "POS112": r["POS110"]["POS111"]["POS112"], "POS113": r["POS110"]["POS113"],
             "POS114": r["POS110"]["POS113"]["POS114"]}
    return records.select("POS040", "POS050", "POS051",
                          *[from_decimal_comma(F.coalesce(e["_wert"], e["_VALUE"]), "decimal(38,2)").alias(k)
                            if "_VALUE" in _fields(records, k) else e["_wert"].try_cast("decimal(38,2)").alias(k)
                            for k, e in paths.items()])


def _fields(records: DataFrame, name: str) -> set[str]:
    """Field names of the element ``name`` in a records schema (empty when absent)."""
    def walk(dtype, path):
        for f in dtype.fields:
            if f.name == name:
                return {g.name for g in f.dataType.fields} if isinstance(f.dataType, T.StructType) else set()
            if isinstance(f.dataType, T.StructType):
                found = walk(f.dataType, path + [f.name])
                if found:
                    return found
        return set()
    return walk(records.schema, [])


def trailer(records: DataFrame, period, lender: str, party: Party = Party()) -> DataFrame:
    """The ``BAS`` record: contact and seven totals; a pair appears only if some record has it."""
    flat = flat_amounts(records)
    sums = flat.agg(*[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in AMOUNTS],
                    F.bool_or(F.col("POS111").isNotNull()).alias("has111"),
                    F.bool_or(F.col("POS113").isNotNull()).alias("has113"))
    contact = {"POS072": party.first_name, "POS073": party.phone, "POS074": party.email}
    return sums.select(
        F.lit(as_date(period).strftime("%Y-%m")).alias("POS010"), F.lit(lender).alias("POS030"),
        *[F.lit(value).cast("string").alias(name) for name, value in contact.items()],
        _wert(F.col("POS100"), POS108=_wert(F.col("POS108")), POS110=_wert(
            F.col("POS110"),
            POS111=F.when(F.col("has111"), _wert(F.col("POS111"), POS112=_wert(F.col("POS112")))),
            POS113=F.when(F.col("has113"), _wert(F.col("POS113"), POS114=_wert(F.col("POS114")))))).alias("POS100"))


def write_submission(records: DataFrame, trailer_row: DataFrame, path: str, lender: str, party: Party = Party(),
                     created: dt.datetime | None = None, stage: str = "Produktion") -> None:
    """Write the whole submission as the one file ``submission.xml`` in ``path``.

    The party is sender, creator and reporter at once.  Other characters than
    ASCII are written as references.
    """
    made = quoteattr((created or dt.datetime.now(dt.timezone.utc)).isoformat(timespec="seconds"))
    spaces = " ".join(f"{name}={quoteattr(uri)}" for name, uri in NAMESPACES.items())
    head = "\n".join([
        f'<?xml version="1.0" encoding="{ENCODING}"?>',
        f'<LIEFERUNG-MIO {spaces} version="1.0" erstellzeit={made} stufe={quoteattr(stage)} dateireferenz="0">',
        party.markup("ABSENDER", lender), party.markup("ERSTELLER", lender), f"<MELDUNG-MIO erstellzeit={made}>",
        party.markup("MELDER", lender)]).encode("ascii", "xmlcharrefreplace").decode()
    tail = "</MELDUNG-MIO>\n</LIEFERUNG-MIO>"

    def lines(rows: DataFrame, part: int, tag: str, keys: list[Column]) -> DataFrame:
        clean = [xml_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in rows.schema]
        markup = F.to_xml(F.struct(*clean), {"rowTag": tag})
        return rows.select(F.lit(part).alias("part"), F.array(*keys).cast("array<string>").alias("key"), ascii_xml(markup).alias("text"))

    ends = records.sparkSession.createDataFrame([(0, [], head), (3, [], tail)], "part int, key array<string>, text string")
    everything = (ends.unionByName(lines(records, 1, "BA", [F.col("POS050"), F.col("POS040"), F.col("POS051")]))
                  .unionByName(lines(trailer_row, 2, "BAS", [])))
    write_documents(everything.withColumn("name", F.lit(DOCUMENT)), path, "name", ["part", "key", "text"], lambda _: F.col("text"))


def _wert_type(*children: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField("_wert", T.StringType()), T.StructField("_VALUE", T.StringType()),
                         *[T.StructField(n, t) for n, t in children]])


READ_SCHEMA = T.StructType([
    *[T.StructField(n, T.StringType()) for n in
      ("POS010", "POS015", "POS030", "POS040", "POS050", "POS051", "POS090", "POS091", "POS093")],
    T.StructField("POS100", _wert_type(
        ("POS108", _wert_type()),
        ("POS110", _wert_type(("POS111", _wert_type(("POS112", _wert_type()))),
                              ("POS113", _wert_type(("POS114", _wert_type())))))))])


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """The ``BA`` records of a written submission, every value as text."""
    return (spark.read.format("xml").options(rowTag="BA", charset=ENCODING, ignoreSurroundingSpaces="false")
            .schema(READ_SCHEMA).load(f"{path}/{DOCUMENT}"))


def compare_submission(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Seven totals and the borrower (``POS050``) set, intended against read back."""
    e, f = flat_amounts(expected), flat_amounts(found)
    sides = (e.select(F.lit(True).alias("_intended"), *AMOUNTS)
             .unionByName(f.select(F.lit(False).alias("_intended"), *AMOUNTS)))
    intended = F.col("_intended")
    both = sides.agg(*[F.coalesce(F.sum(F.when(intended, F.col(k))), F.lit(0)).alias(k) for k in AMOUNTS],
                     *[F.coalesce(F.sum(F.when(~intended, F.col(k))), F.lit(0)).alias(f"f_{k}") for k in AMOUNTS])
    totals = both.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("item"), F.col(k).cast("decimal(38,2)").alias("expected"),
                 F.col(f"f_{k}").cast("decimal(38,2)").alias("found")) for k in AMOUNTS])).alias("t")).select("t.*")
    keys_e = e.select(F.col("POS050").alias("k")).distinct().withColumn("in_e", F.lit(True))
    keys_f = f.select(F.col("POS050").alias("k")).distinct().withColumn("in_f", F.lit(True))
    sets = keys_e.join(keys_f, "k", "full_outer").agg(
        F.lit("borrower_set").alias("item"),
        F.count_if(F.col("in_e")).cast("decimal(38,2)").alias("expected"),
        F.count_if(F.col("in_f")).cast("decimal(38,2)").alias("found"),
        F.count_if(F.col("in_e").isNull() | F.col("in_f").isNull()).alias("differ"))
    sets = sets.select("item", "expected", "found", (F.col("differ") == 0).alias("match"))
    return totals.withColumn("match", F.col("expected") == F.col("found")).unionByName(sets)


def length_faults(records: DataFrame) -> DataFrame:
    """Records whose borrower number, group number or name has the wrong length."""
    checks = [("POS040", ID_WIDTH), ("POS050", ID_WIDTH), ("POS051", NAME_WIDTH)]
    bad = F.filter(F.array(*[
        F.when(F.col(n).isNotNull() & (F.col(n) != "") & (F.length(n) != w),
               F.struct(F.lit(n).alias("field"), F.col(n).alias("value"), F.length(n).alias("length")))
        for n, w in checks]), lambda x: x.isNotNull())
    return records.select("POS040", F.explode(bad).alias("b")).select("POS040", "b.field", "b.value", "b.length")


def large_exposure_submission_of(positions: DataFrame, period, lender: str, path: str, party: Party = Party()
                                 ) -> tuple[DataFrame, DataFrame]:
    """Write the submission below ``path``; return ``(comparison, length faults)``."""
    spark = positions.sparkSession
    # The intended records are written once and read back, so the XML, its
    # trailer and the comparison share one computation of the listing.
    submission_records(positions, period, lender).write.mode("errorifexists").parquet(f"{path}/intended")
    records = spark.read.parquet(f"{path}/intended")
    write_submission(records, trailer(records, period, lender, party), f"{path}/document", lender, party)
    found = read_submission(spark, f"{path}/document")
    return compare_submission(records, found), length_faults(found)


def large_exposure_submission(spark: SparkSession, data_dir: str, report_dt=defaults.REPORT_DT,
                              lender: str = defaults.LENDER, out_dir: str | None = None, party: Party = Party()) -> DataFrame:
    """Submission of the monthly listing's borrowers; returns the comparison
    rows with the length faults counted in an extra ``length_faults`` row."""
    exp_t, pos_t, grp_t = exposures._tables(spark, data_dir)
    listing = exposures.large_exposure_analysis_of(exp_t, pos_t, grp_t, report_dt)
    folder = out_dir or run_dir(spark, "large_exposure_submission")
    comparison, faults = large_exposure_submission_of(positions_from_listing(listing), report_dt, lender, folder, party)
    files.run_all([lambda: faults.write.mode("errorifexists").parquet(f"{folder}/length_faults"),
                   lambda: comparison.write.mode("errorifexists").parquet(f"{folder}/comparison")])
    n = spark.read.parquet(f"{folder}/length_faults").agg(
        F.lit("length_faults").alias("item"), F.lit(0).cast("decimal(38,2)").alias("expected"),
        F.count(F.lit(1)).cast("decimal(38,2)").alias("found"))
    return spark.read.parquet(f"{folder}/comparison").unionByName(
        n.withColumn("match", F.col("found") == 0))

