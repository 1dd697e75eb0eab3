"""Extract specifications of the credit, financial-statistics and liquidity returns.

Each specification lists its bundles in order; a sheet names its source
table, snapshot keys, sort, column range and date columns.  Placeholders
(sheets without a source) keep their position.  Literal tables of the
financial-statistics extract are caller data and are passed in by name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..operators.extract import Sheet, extract_bundles, placeholder

# Credit register: bundle 1 is the full extract, bundle 2 the upload layout.
CREDIT = {
    "credit_extract": (
        Sheet("ax_ACCNTING", "accounting", "RS", ("_check__counterparty_id",), "OBSRVD_AGNT_ID"),
        Sheet("ax_ENTTY", "entity", "RS", ("ENTTY_ID",), "ENTTY_ID"),
        Sheet("ax_ENTTY_DFLT", "entity_default", "RS", (), "ENTTY_ID", "CSTM_3"),
        Sheet("ax_ENTTY_INSTRMNT", "entity_instrument", "RS", (), "OBSRVD_AGNT_ID", "CSTM_3"),
        Sheet("ax_FNNCL", "financial", "RS", (), "OBSRVD_AGNT_ID", "CSTM_3"),
        Sheet("ax_INSTRMNT", "instrument", "RS", (), "OBSRVD_AGNT_ID", "CSTM_3"),
        Sheet("ax_OBSRVD_AGNT", "observed_agent", "RS", (), "RPRTNG_AGNT_ID", "CSTM_3"),
        Sheet("ax_RPRTNG_AGNT", "reporting_agent", "RS", (), "RPRTNG_AGNT_ID", "CSTM_3"),
    ),
    "credit_upload": (
        placeholder("BBK_RIAD_HEADER"),
        placeholder("BBK_HEADER"),
        Sheet("ax_ENTTY", "entity_upload", "RS", (), "RPRTNG_AGNT_ID", "CSTM_3"),
        placeholder("ax_ENTTY_PRTCTD"),
        placeholder("ax_ENTTY_RSK"),
        placeholder("ax_ENTTY_DFLT"),
        Sheet("ax_ENTTY_INSTRMNT", "entity_instrument_upload", "RS", (), "RPRTNG_AGNT_ID", "CSTM_3"),
        Sheet("ax_INSTRMNT", "instrument_upload", "RS", (), "RPRTNG_AGNT_ID", "FV_CHNG_CR_BFR_PRCHS_VR"),
        Sheet("ax_ACCNTNG", "accounting_upload", "RS", (), "RPRTNG_AGNT_ID", "CSTM_3"),
        Sheet("ax_FNNCL", "financial_upload", "RS", (), "RPRTNG_AGNT_ID", "OFF_BLNC_SHT_AMNT_VR"),
    ),
}

# Financial statistics: dates written dd-MMM-yyyy.
FINANCIAL_STATISTICS_DATE_LAYOUT = "dd-MMM-yyyy"
FINANCIAL_STATISTICS = {
    "finstat_main": (
        placeholder("Client_static"), placeholder("FX Rates"), placeholder("Entity Hierarchy"),
        placeholder("Entity"),
        Sheet("Position", "position", "RSG", ("ID",), "ID", "LKUPISADVANCENOTLOAN",
              ("STARTDATE", "MATURITYDATE", "DUEDATE")),
        Sheet("Position Extended", "position_extended", "RSG", ("ID",), "ID", "CARRYINGAMOUNT"),
        Sheet("Counterparty", "counterparty", "RSG", ("ID",), "ID", "LKUPISHOLDINGCOMPANY"),
        Sheet("Other Assets Liabilities", "other_assets_liabilities", "RSG", ("ID",), "ID", "INSTID"),
        placeholder("Report Data"), placeholder("Profit and Loss"),
        Sheet("Instrument", "instrument", "RSG", ("ID",), "ID", "LKUPCOUNTRYOFISSUE", ("STARTDATE",)),
        placeholder("PL Movements"), placeholder("Facility"), placeholder("OAL Movements"),
        Sheet("Position Movements", "position_movements", "RSG", ("ID",), "ID", "EXCLUSIONFLAG_GB",
              ("MOVEMENTDATE",)),
    ),
    "finstat_de": (
        Sheet("Counterparty DE", "counterparty_de", "RSG", ("ID",), "ID", "LKUPISSYSTEMICINVESTMENTFIRM"),
        Sheet("Position DE", "position_de", "RSG", ("ID",), "ID", "LKUPISCONSUMPTIONPURPOSE"),
        *[placeholder(n) for n in (
            "Profit and Loss DE", "Entity DE", "Entity Hierarchy DE", "Report Data K4 Asset",
            "Report Data K4 comp", "Report Data K4 part", "Report Data SAKI", "Report Data DE",
            "Report Data Domestic", "Report Data GVKI", "Report Data K3 Asset", "Report Data K3 comp",
            "Report Data K3 part", "Report Data WP", "Report Data Z5")],
    ),
    "finstat_fin": (
        placeholder("Entity FIN"), placeholder("Report Data F40_01"),
        Sheet("Position FIN", "position_fin", "RSG", ("ID",), "ID", "LKUPISNONPERFORMINGCALCEXCLUSION"),
        Sheet("Position Extended FIN", "position_extended_fin", "RSG", ("ID",), "ID",
              "FAIRVALUEDUETOINTERESTRATERISK"),
        Sheet("Counterparty FIN", "counterparty_fin", "RSG", ("ID",), "ID", "CONTAGIONGROUPID"),
        Sheet("Other Assets Liabilities FIN", "other_assets_liabilities_fin", "RSG", ("ID",), "ID",
              "LKUPISIRBINSTITUTIONCLASS"),
        Sheet("Profit and Loss FIN", "profit_and_loss_fin", "RSG", ("ID",), "ID",
              "LKUPISNONPERFORMINGCALCEXCLUSION"),
        *[placeholder(n) for n in (
            "ax_filing_indicators", "Collateral Possessed FIN", "Equity Change FIN", "Benefit Plan FIN",
            "Benefit Plan Movements FIN", "Report Data F40_02", "Report Data FIN", "Report Data C33")],
    ),
}

# Liquidity: dates written yyyyMMdd; the two variants differ only in the
# cash-flow source table.
LIQUIDITY_DATE_LAYOUT = "yyyyMMdd"
LIQUIDITY_CASHFLOW_SOURCE = {"stable_funding": "cashflow_nsfr", "coverage": "cashflow_lcr"}


def liquidity_bundle(variant: str) -> dict:
    cashflow = LIQUIDITY_CASHFLOW_SOURCE[variant]
    return {f"liquidity_{variant}": (
        Sheet("CounterpartyCalc_Input", "counterparty", "RSG", ("cparty_id",), "CPARTY_ID", "NATIONAL_CODE"),
        Sheet("CashflowCalc_Input", cashflow, "RSG", ("ORG_UNIT",), "ORG_UNIT", "CUSTOM_5",
              ("MATURITY_DATE", "START_DATE")),
        Sheet("PositionCalc_Input", "position", "RSG", ("ORG_UNIT",), "ORG_UNIT", "CUSTOM_5",
              ("MATURITY_DATE", "START_DATE")),
        Sheet("ForeignExchangeRate", "fx_rate", "R", ("REPORTING_CCY_CODE",), "REPORTING_CCY_CODE", "FX_RATE"),
        Sheet("ReportingEntity", "reporting_entity", "RSG", ("ENTITY",), "ENTITY", "NATIONAL_CODE"),
        Sheet("CapitalInstrument_Input", "capital_instrument", "RSG", ("ENTITY",), "ENTITY", "CUSTOM_3",
              ("MATURITY_DATE",)),
        Sheet("BenchmarkData_Input", "benchmark_data", "", ("ORG_UNIT",), "ORG_UNIT",
              "INTEREST_RATE_EFFECTIVE_DATE"),
        Sheet("ReportingParameters", "reporting_parameters", "RSG", ("ENTITY",), "ENTITY", "CUSTOM_PARAMETER"),
        Sheet("JurisdictionCode", "jurisdiction_code", "RSG", ("JURISDICTION_CODE",), "JURISDICTION_CODE",
              "LIQ_PERIOD_MONTHS"),
        Sheet("ReportingEntitySubsidiaries", "entity_subsidiaries", "RSG", ("PARENT_ENTITY",), "PARENT_ENTITY",
              "NATIONAL_CODE"),
        Sheet("BusinessLineHierarchy", "business_line_hierarchy", "RSG", ("BUSINESS_LINE_GROUP",),
              "BUSINESS_LINE_GROUP", "BUSINESS_LINE"),
        Sheet("BusinessLineGroup", "business_line_group", "RSG", ("BUSINESS_LINE_GROUP",),
              "BUSINESS_LINE_GROUP", "BUSINESS_LINE_GROUP_DESC"),
        Sheet("ReportingEntityHierarchy", "entity_hierarchy", "RSG", ("ENTITY",), "ENTITY",
              "DOM_CCY_OF_ORG_UNIT"),
        Sheet("BehaviouralFlowCalc_Input", "behavioural_flow", "RSG", ("ORG_UNIT",), "ORG_UNIT",
              "CARRYING_AMOUNT_ORIG"),
        Sheet("PostCRMRiskWeights_Input", "post_crm_risk_weights", "RSG", ("ENTITY",), "ENTITY", "CUSTOM_5"),
        Sheet("SignificantCurrency", "significant_currency", "RSG", ("ENTITY",), "ENTITY", "CCY_DESCRIPTION"),
    )}


def credit_extract_of(tables: Mapping[str, DataFrame], report_dt, snapshot_dt, path: str) -> DataFrame:
    return extract_bundles(tables, CREDIT, path, report_dt, snapshot_dt)


def financial_statistics_extract_of(tables: Mapping[str, DataFrame], report_dt, snapshot_dt, granularity,
                                    path: str, literals: Mapping[str, DataFrame] | None = None,
                                    headers: Mapping[str, T.StructType] | None = None) -> DataFrame:
    return extract_bundles(tables, FINANCIAL_STATISTICS, path, report_dt, snapshot_dt, granularity,
                           FINANCIAL_STATISTICS_DATE_LAYOUT, literals, headers)


def liquidity_extract_of(tables: Mapping[str, DataFrame], report_dt, snapshot_dt, granularity, path: str,
                         variant: str = "stable_funding") -> DataFrame:
    return extract_bundles(tables, liquidity_bundle(variant), path, report_dt, snapshot_dt, granularity,
                           LIQUIDITY_DATE_LAYOUT)
