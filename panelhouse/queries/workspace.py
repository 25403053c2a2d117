"""Shared study period and workspace setup for the predefined queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from panelhouse.plans.market import MarketData
from panelhouse.plans.store import ResearchStore
from panelhouse.rules import MarketRules
from panelhouse.runtime import new_folder

STUDY_MONTHS = ("2023-07", "2024-06")
STUDY_RULES = MarketRules(last_year=2024)


def load_study_market(spark: SparkSession, data_dir: str) -> MarketData:
    """Load the landed market data with a calendar that ends in the study's last year."""
    return MarketData(spark, data_dir, STUDY_RULES)


def create_workspace(
    spark: SparkSession, data_dir: str, rules: MarketRules = STUDY_RULES
) -> tuple[MarketData, ResearchStore]:
    """Return the landed market data and a new, empty store in the shared checkpoint directory."""
    return MarketData(spark, data_dir, rules), ResearchStore(
        spark, new_folder(spark, "store")
    )
