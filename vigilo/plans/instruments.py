"""Spanish instrument-activity return (one row per instrument and period).

Twenty-one entries: row count, entity, lengths, code domains, columns that
must be filled or empty, count comparisons and the footing of purchases
against the four warning and assessment outcomes.  All row verdicts pass on
an empty snapshot, and everything is evaluated in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import MONEY
from ..operators import checks as C
from ..sources.tables import read_table, snapshot_scan
from . import defaults

INSTRUMENT_TYPES = (*range(1, 25), 29, 30, 31)
# Types that need the descriptive-data code.
DESCRIBED_TYPES = (5, 17, 18, 20, 21, 22, 23, 24, 29)
INTERNAL_RISK = ("105", "205", "305", "405", "505")
MARKETS = ("CR", "CO")
YES_NO = ("SI", "NO")
OUTCOMES = ("aviso_inadecuado", "aviso_no_conveniente", "evaluado_adecuado", "evaluado_conveniente")
RESERVED = tuple(f"reservado_{i}" for i in range(1, 8))
# Structured bonds that must be typed 4 and marked complex (a caller parameter).
WATCH_LIST = ("IE00B4ND3602", "IE00B4NCWG09", "IE00B8HGT870", "IE00B579F325", "IE00BMTM6B32",
              "XS2819843736", "IE00BMTM6D55", "JE00B588CD74", "JE00BYQY3Z98", "JE00B78CGV99",
              "XS2819843900", "FR0013416716")


def _type(*values):
    return F.col("tipo_instrumento").isin(list(values))


def domain_checks() -> list[C.Check]:
    """Row verdicts on instrument attributes; a null fails unless null is asked for."""
    reserved_null = None
    for c in RESERVED:
        e = F.col(c).isNull()
        reserved_null = e if reserved_null is None else reserved_null & e
    return [
        C.all_rows("isin_len12", "ISIN is 12 characters", F.length("isin") == 12),
        C.all_rows("type_domain", "type in 1-24, 29-31", _type(*INSTRUMENT_TYPES)),
        C.all_rows("divisa_len3", "currency is 3 characters", F.length("divisa") == 3),
        C.all_rows("issuer_filled", "issuer is not null", F.col("emisor").isNotNull()),
        C.all_rows("maturity_filled", "maturity year is not null", F.col("anio_vencimiento").isNotNull()),
        C.all_rows("guaranteed_null", "guaranteed capital is null", F.col("pct_capital_garantizado").isNull()),
        C.all_rows("target_null", "target return is null", F.col("pct_rentabilidad_objetivo").isNull()),
        C.all_rows("linked_no", "linked is NO", F.col("vinculado") == "NO"),
        C.all_rows("reg_risk_null", "regulatory risk is null", F.col("riesgo_normativo").isNull()),
        C.all_rows("internal_risk", "internal risk in 105-505", F.col("riesgo_interno").isin(*INTERNAL_RISK)),
        C.all_rows("market", "market in CR, CO", F.col("cotizacion").isin(*MARKETS)),
        C.all_rows("complex", "complex in SI, NO", F.col("complejo").isin(*YES_NO)),
        C.all_rows("reserved_null", "seven reserved columns null", reserved_null),
        C.all_rows("type4_complex", "type 4 is complex", F.col("complejo") == "SI", scope=_type(4)),
    ]


def footing_check(check_id: str, measure: str) -> C.Check:
    """Purchases equal the sum of the four outcome columns' sums; a column
    whose sum is null (all null) fails the check."""
    parts = {"total": (C.SUM, F.sum(F.col(f"compras_{measure}")).cast(MONEY))}
    for o in OUTCOMES:
        parts[o] = (C.SUM, F.sum(F.col(f"{o}_{measure}")).cast(MONEY))

    def final(p):
        s = None
        for o in OUTCOMES:
            s = p[o] if s is None else s + p[o]
        return F.coalesce(p["total"] == s, F.lit(False)), p["total"], None, None

    return C.custom(check_id, f"purchases = sum of outcomes ({measure})", "check", parts, final)


def suite_checks(entity: str, watch_list: Sequence[str]) -> list[C.Check]:
    """The 21 entries, in order (there is no entry 09)."""
    d = {c.check_id: c for c in domain_checks()}

    def renumber(c: C.Check, check_id: str) -> C.Check:
        return C.Check(check_id, c.label, c.kind, c.parts, c.final)

    watch = F.col("isin").isin(list(watch_list)) if watch_list else F.lit(False)
    return [
        C.row_count("01", "number of rows"),
        C.all_rows("02", f"entidad is {entity}", F.col("entidad") == F.lit(entity)),
        renumber(d["isin_len12"], "03"), renumber(d["type_domain"], "04"), renumber(d["divisa_len3"], "05"),
        C.all_rows("06", "currency is not null", F.col("divisa").isNotNull()),
        renumber(d["issuer_filled"], "07"), renumber(d["maturity_filled"], "08"),
        renumber(d["guaranteed_null"], "10"), renumber(d["target_null"], "11"),
        C.counts_match("12", "#(types needing descriptive data) = #(descriptive data filled)",
                       _type(*DESCRIBED_TYPES), F.col("otros_datos_clave").isNotNull()),
        renumber(d["linked_no"], "13"), renumber(d["reg_risk_null"], "14"), renumber(d["internal_risk"], "15"),
        renumber(d["market"], "16"), renumber(d["complex"], "17"),
        footing_check("18", "num"), footing_check("19", "importe"),
        renumber(d["reserved_null"], "20"), renumber(d["type4_complex"], "21"),
        C.counts_match("22", "#(watch list and type 4) = #(watch list and complex)",
                       watch & _type(4), watch & (F.col("complejo") == "SI")),
    ]


def instrument_suite_of(activity: DataFrame, report_dt, snapshot_dt, entity: str = defaults.ENTITY,
                        watch_list: Sequence[str] = WATCH_LIST) -> DataFrame:
    snap = snapshot_scan(activity, report_dt, snapshot_dt)
    return C.run_suite(snap, suite_checks(entity, watch_list), "instrument activity")


def instrument_domain_checks_of(activity: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    snap = snapshot_scan(activity, report_dt, snapshot_dt)
    res = C.run_suite(snap, domain_checks(), "instrument domains")
    return res.select(F.col("check_id").alias("check"), "violations", F.col("passed").alias("ok"))


def instrument_footing_of(activity: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    snap = snapshot_scan(activity, report_dt, snapshot_dt)
    aggs = []
    for m in ("num", "importe"):
        aggs.append(F.sum(f"compras_{m}").cast(MONEY).alias(f"{m}_total"))
        aggs += [F.sum(f"{o}_{m}").cast(MONEY).alias(f"{m}_{o}") for o in OUTCOMES]
    agg = snap.agg(*aggs)
    structs = []
    for m in ("num", "importe"):
        parts = None
        for o in OUTCOMES:
            parts = F.col(f"{m}_{o}") if parts is None else parts + F.col(f"{m}_{o}")
        structs.append(F.struct(F.lit(m).alias("measure"), F.col(f"{m}_total").alias("total"),
                                parts.cast(MONEY).alias("parts"),
                                F.coalesce(F.col(f"{m}_total") == parts, F.lit(False)).alias("ok")))
    return agg.select(F.inline(F.array(*structs)))


def instrument_other_data_count_of(activity: DataFrame, report_dt, snapshot_dt) -> DataFrame:
    snap = snapshot_scan(activity, report_dt, snapshot_dt)
    agg = snap.agg(F.count_if(_type(*DESCRIBED_TYPES)).alias("typed"),
                   F.count_if(F.col("otros_datos_clave").isNotNull()).alias("described"))
    return agg.select("typed", "described", (F.col("typed") == F.col("described")).alias("ok"))


def watch_list_consistency_of(activity: DataFrame, report_dt, snapshot_dt,
                              watch_list: Sequence[str]) -> DataFrame:
    snap = snapshot_scan(activity, report_dt, snapshot_dt)
    scope = F.col("isin").isin(list(watch_list)) if watch_list else F.lit(False)
    agg = snap.agg(F.count_if(scope & _type(4)).alias("type4"),
                   F.count_if(scope & (F.col("complejo") == "SI")).alias("complex"))
    return agg.select("type4", "complex", (F.col("type4") == F.col("complex")).alias("ok"))


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instrument_activity")


def instrument_activity_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return instrument_suite_of(_activity(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def instrument_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return instrument_domain_checks_of(_activity(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def instrument_footing(spark: SparkSession, data_dir: str) -> DataFrame:
    return instrument_footing_of(_activity(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def instrument_other_data_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return instrument_other_data_count_of(_activity(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT)


def watch_list_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_list_consistency_of(_activity(spark, data_dir), defaults.REPORT_DT, defaults.SNAPSHOT_DT,
                                     WATCH_LIST)


# --------------------------------------------------------------------------
# Results of the registered jobs stated in SQL (DuckDB dialect), for testing.

_SNAPSHOT_SQL = ("SELECT * FROM instrument_activity "
                 "WHERE report_dt = DATE '2025-12-31' AND snapshot_dt = DATE '2026-01-10'")


def _list_sql(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


def _footing_sql(measure: str) -> str:
    parts = " + ".join(f"sum({o}_{measure})" for o in OUTCOMES)
    return (f"SELECT '{measure}' AS measure, CAST(sum(compras_{measure}) AS DECIMAL(38,2)) AS total, "
            f"CAST({parts} AS DECIMAL(38,2)) AS parts, "
            f"coalesce(CAST(sum(compras_{measure}) AS DECIMAL(38,2)) = CAST({parts} AS DECIMAL(38,2)), false) AS ok "
            f"FROM s")


INSTRUMENT_FOOTING_SQL = f"""
WITH s AS ({_SNAPSHOT_SQL})
{_footing_sql('num')}
UNION ALL
{_footing_sql('importe')}
"""

INSTRUMENT_OTHER_DATA_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE tipo_instrumento IN ({_list_sql(DESCRIBED_TYPES)})) AS typed,
       count(*) FILTER (WHERE otros_datos_clave IS NOT NULL) AS described,
       count(*) FILTER (WHERE tipo_instrumento IN ({_list_sql(DESCRIBED_TYPES)}))
         = count(*) FILTER (WHERE otros_datos_clave IS NOT NULL) AS ok
FROM ({_SNAPSHOT_SQL}) s
"""

WATCH_LIST_CONSISTENCY_SQL = f"""
SELECT count(*) FILTER (WHERE tipo_instrumento = 4) AS type4,
       count(*) FILTER (WHERE complejo = 'SI') AS complex,
       count(*) FILTER (WHERE tipo_instrumento = 4) = count(*) FILTER (WHERE complejo = 'SI') AS ok
FROM ({_SNAPSHOT_SQL}) s WHERE isin IN ({_list_sql(WATCH_LIST)})
"""

_DOMAIN_PREDICATES = (
    ("isin_len12", "length(isin) = 12", None),
    ("type_domain", f"tipo_instrumento IN ({_list_sql(INSTRUMENT_TYPES)})", None),
    ("divisa_len3", "length(divisa) = 3", None),
    ("issuer_filled", "emisor IS NOT NULL", None),
    ("maturity_filled", "anio_vencimiento IS NOT NULL", None),
    ("guaranteed_null", "pct_capital_garantizado IS NULL", None),
    ("target_null", "pct_rentabilidad_objetivo IS NULL", None),
    ("linked_no", "vinculado = 'NO'", None),
    ("reg_risk_null", "riesgo_normativo IS NULL", None),
    ("internal_risk", f"riesgo_interno IN ({_list_sql(INTERNAL_RISK)})", None),
    ("market", f"cotizacion IN ({_list_sql(MARKETS)})", None),
    ("complex", f"complejo IN ({_list_sql(YES_NO)})", None),
    ("reserved_null", " AND ".join(f"{c} IS NULL" for c in RESERVED), None),
    ("type4_complex", "complejo = 'SI'", "tipo_instrumento = 4"),
)

INSTRUMENT_DOMAIN_CHECKS_SQL = f"""
WITH s AS ({_SNAPSHOT_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", count(*) FILTER (WHERE {scope or 'true'} AND coalesce({pred}, false) = false) "
    f"AS violations, count(*) FILTER (WHERE {scope or 'true'} AND coalesce({pred}, false) = false) = 0 AS ok FROM s"
    for name, pred, scope in _DOMAIN_PREDICATES)

# The 21-entry suite: (entry, label, kind, SQL of the kind's arguments).
# Kinds: rows; every (predicate, scope); counts (two filters); foot (measure).
_DOMAIN_SQL = {name: (pred, scope) for name, pred, scope in _DOMAIN_PREDICATES}
_WATCH_SQL = f"isin IN ({_list_sql(WATCH_LIST)})"
_SUITE_SQL_ENTRIES = (
    ("01", "number of rows", "rows", None),
    ("02", f"entidad is {defaults.ENTITY}", "every", (f"entidad = '{defaults.ENTITY}'", None)),
    ("03", "ISIN is 12 characters", "every", _DOMAIN_SQL["isin_len12"]),
    ("04", "type in 1-24, 29-31", "every", _DOMAIN_SQL["type_domain"]),
    ("05", "currency is 3 characters", "every", _DOMAIN_SQL["divisa_len3"]),
    ("06", "currency is not null", "every", ("divisa IS NOT NULL", None)),
    ("07", "issuer is not null", "every", _DOMAIN_SQL["issuer_filled"]),
    ("08", "maturity year is not null", "every", _DOMAIN_SQL["maturity_filled"]),
    ("10", "guaranteed capital is null", "every", _DOMAIN_SQL["guaranteed_null"]),
    ("11", "target return is null", "every", _DOMAIN_SQL["target_null"]),
    ("12", "#(types needing descriptive data) = #(descriptive data filled)", "counts",
     (f"tipo_instrumento IN ({_list_sql(DESCRIBED_TYPES)})", "otros_datos_clave IS NOT NULL")),
    ("13", "linked is NO", "every", _DOMAIN_SQL["linked_no"]),
    ("14", "regulatory risk is null", "every", _DOMAIN_SQL["reg_risk_null"]),
    ("15", "internal risk in 105-505", "every", _DOMAIN_SQL["internal_risk"]),
    ("16", "market in CR, CO", "every", _DOMAIN_SQL["market"]),
    ("17", "complex in SI, NO", "every", _DOMAIN_SQL["complex"]),
    ("18", "purchases = sum of outcomes (num)", "foot", "num"),
    ("19", "purchases = sum of outcomes (importe)", "foot", "importe"),
    ("20", "seven reserved columns null", "every", _DOMAIN_SQL["reserved_null"]),
    ("21", "type 4 is complex", "every", _DOMAIN_SQL["type4_complex"]),
    ("22", "#(watch list and type 4) = #(watch list and complex)", "counts",
     (f"{_WATCH_SQL} AND tipo_instrumento = 4", f"{_WATCH_SQL} AND complejo = 'SI'")),
)


def _suite_entry_sql(ordinal: int, entry: str, label: str, kind: str, args) -> str:
    head = f"SELECT 'instrument activity' AS suite, {ordinal} AS ordinal, '{entry}' AS check_id, '{label}' AS label"
    if kind == "rows":
        return (f"{head}, 'figure' AS kind, CAST(NULL AS BOOLEAN) AS passed, CAST(count(*) AS DECIMAL(38,2)) AS value,"
                f" count(*) AS rows_in_scope, CAST(NULL AS BIGINT) AS violations FROM s")
    if kind == "every":
        pred, scope = args
        in_scope = f"count(*) FILTER (WHERE {scope or 'true'})"
        bad = f"count(*) FILTER (WHERE {scope or 'true'} AND coalesce({pred}, false) = false)"
        return (f"{head}, 'check', {bad} = 0, CAST(NULL AS DECIMAL(38,2)), {in_scope}, {bad} FROM s")
    if kind == "counts":
        p, q = (f"count(*) FILTER (WHERE {c})" for c in args)
        return f"{head}, 'check', {p} = {q}, CAST({q} AS DECIMAL(38,2)), {p}, abs({p} - {q}) FROM s"
    total = f"CAST(sum(compras_{args}) AS DECIMAL(38,2))"
    parts = " + ".join(f"CAST(sum({o}_{args}) AS DECIMAL(38,2))" for o in OUTCOMES)
    return (f"{head}, 'check', coalesce({total} = {parts}, false), {total}, CAST(NULL AS BIGINT), "
            f"CAST(NULL AS BIGINT) FROM s")


INSTRUMENT_ACTIVITY_SUITE_SQL = f"""
WITH s AS ({_SNAPSHOT_SQL})
""" + "\nUNION ALL\n".join(_suite_entry_sql(i, *e) for i, e in enumerate(_SUITE_SQL_ENTRIES, start=1))
