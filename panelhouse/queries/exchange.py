"""Queries on exchange responses: decoded records, listings and the security master."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelhouse.operators import master
from panelhouse.periods import DateRange
from panelhouse.plans import exchange
from panelhouse.queries.workspace import (
    STUDY_RULES,
    load_study_market,
    create_workspace,
)


def payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all record fields from well-formed responses."""
    return exchange.decode_payloads(*create_workspace(spark, data_dir))


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as current, superseded, recovered or lost."""
    return exchange.validate_responses(*create_workspace(spark, data_dir)).selectExpr(
        "resp_id", "feed", "trade_dt", "status", "n_records", "n_copies"
    )


def sector_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both markets' listings by landed date, with normalised sector and parsed market cap."""
    return exchange.build_listing(*create_workspace(spark, data_dir))


def recode_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sector label with its normalised value, including unmapped labels."""
    market = load_study_market(spark, data_dir)
    return master.sector_labels(market.mentions("listing"), market.rules)


def index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constituents of the tracked indices for every landed date."""
    market = load_study_market(spark, data_dir)
    return master.join_membership_lists(
        market.mentions("index_members"), list(market.rules.tracked_indices)
    )


def investment_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed funds for every landed date."""
    return exchange.build_fund_list(*create_workspace(spark, data_dir))


def security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with sector, index and fund flags, and eligibility for every landed date."""
    return exchange.build_master(*create_workspace(spark, data_dir))


def security_master_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the security master by joining lists on code only, so misspelled names keep flags."""
    market, store = create_workspace(
        spark, data_dir, replace(STUDY_RULES, match_names=False)
    )
    return exchange.build_master(market, store)


def name_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find security master rows that are missing a flag because of a name mismatch."""
    market = load_study_market(spark, data_dir)
    return master.find_name_mismatches(market.pages(), market.rules, market.index_lists)


def month_end_table(
    spark: SparkSession, data_dir: str, months: DateRange = ("2023-03", "2024-06")
) -> DataFrame:
    """Load snapshots for the given application months, with vendor columns on eligible rows."""
    return exchange.load_month_end(*create_workspace(spark, data_dir), months)
