"""Panel extracts for the investable universe over a range of application months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelhouse.queries.workspace import STUDY_MONTHS, load_study_market
from panelhouse.sources.feeds import ANNUAL, DAILY, PROVISIONAL, QUARTERLY


def daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily measures over the lagged window, with a lookback of 20 trading days."""
    return load_study_market(spark, data_dir).extract(DAILY, STUDY_MONTHS, lookback=20)


def quarterly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract confirmed quarterly financials over the lagged window, with a 4-quarter lookback."""
    return load_study_market(spark, data_dir).extract(
        QUARTERLY, STUDY_MONTHS, lookback=4
    )


def provisional_extract(
    spark: SparkSession, data_dir: str, run_day: date = date(2024, 6, 2)
) -> DataFrame:
    """Extract provisional quarterly figures as of ``run_day``, with a two-fiscal-year lookback."""
    market = load_study_market(spark, data_dir)
    return market.extract(PROVISIONAL, STUDY_MONTHS, lookback="2Y", as_of=run_day)


def annual_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract annual financials over the lagged window, with a two-year lookback."""
    return load_study_market(spark, data_dir).extract(ANNUAL, STUDY_MONTHS, lookback=2)


def returns_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily returns for the universe and market indices, sorted by date and symbol."""
    return load_study_market(spark, data_dir).extract_returns(STUDY_MONTHS)
