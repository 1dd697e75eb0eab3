"""Review of a submitted payment-statistics message and of the supervisor's feedback.

The submitted message holds one observation per position (``PSTN``), area
(``AREA``), count (``NMBR``) and value (``VL``); merchant-level positions
(``PSTN`` containing ``.mcc``) also carry the merchant code (``MCC``).  The
review lists areas outside the country list (all observations), merchant codes
outside the merchant-code list (area ``W0``, merchant positions) and the count
and value per position for the other ``W0`` observations.

The feedback message names each breached validation rule in ``VLDTN_ID``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, normalize_code
from .codes import GEO, MCC

WORLD = "W0"
SUBMISSION_ATTRIBUTES = ("PSTN", "AREA", "NMBR", "VL", "MCC")
FEEDBACK_ATTRIBUTES = ("VLDTN_ID",)


def areas_outside(obs: DataFrame, countries: Sequence[str] = GEO) -> DataFrame:
    """Distinct normalised areas of all observations that are not in ``countries``."""
    area = normalize_code("AREA")
    allowed = [c.strip().upper() for c in countries]
    return (obs.where(~is_blank("AREA")).select(area.alias("area")).distinct()
            .where(~F.col("area").isin(*allowed, WORLD)))


def merchant_positions(obs: DataFrame) -> F.Column:
    return (F.col("AREA") == WORLD) & F.col("PSTN").contains(".mcc")


def merchant_codes_outside(obs: DataFrame, mcc: Sequence[str] = MCC) -> DataFrame:
    allowed = [c.strip().upper() for c in mcc]
    code = normalize_code("MCC")
    return (obs.where(merchant_positions(obs) & ~is_blank("MCC")).select(code.alias("mcc")).distinct()
            .where(~F.col("mcc").isin(*allowed)))


def position_totals(obs: DataFrame) -> DataFrame:
    """Count and value per position of the non-merchant ``W0`` observations;
    missing numbers count 0, malformed ones are left out of the sums."""
    rows = obs.where((F.col("AREA") == WORLD) & ~F.coalesce(F.col("PSTN").contains(".mcc"), F.lit(False)))
    return rows.groupBy(F.col("PSTN").alias("position")).agg(
        F.coalesce(F.sum(F.col("NMBR").try_cast("bigint")), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.sum(F.col("VL").try_cast("decimal(38,2)")), F.lit(0)).cast("decimal(38,2)").alias("value"))


def payment_output_review_of(obs: DataFrame, countries: Sequence[str] = GEO,
                             mcc: Sequence[str] = MCC) -> DataFrame:
    """All findings in one table: ``finding, key, count, value``."""
    def tagged(df, finding, key):
        return df.select(F.lit(finding).alias("finding"), F.col(key).alias("key"),
                         F.lit(None).cast("bigint").alias("count"), F.lit(None).cast("decimal(38,2)").alias("value"))
    totals = position_totals(obs).select(F.lit("position_total").alias("finding"),
                                         F.col("position").alias("key"), "count", "value")
    return (tagged(areas_outside(obs, countries), "area_outside_list", "area")
            .unionByName(tagged(merchant_codes_outside(obs, mcc), "merchant_code_outside_list", "mcc"))
            .unionByName(totals))


def breached_rules_of(feedback: DataFrame) -> DataFrame:
    """Distinct non-empty rule IDs (``kind`` rule) and their number (``kind`` count)."""
    ids = feedback.where(~is_blank("VLDTN_ID")).select(F.col("VLDTN_ID").alias("rule_id")).distinct()
    rules = ids.select(F.lit("rule").alias("kind"), "rule_id", F.lit(None).cast("bigint").alias("rules_breached"))
    count = ids.agg(F.lit("count").alias("kind"), F.lit(None).cast("string").alias("rule_id"),
                    F.count(F.lit(1)).alias("rules_breached"))
    return rules.unionByName(count)
