"""Jobs that write the model portfolio, run the models and report their evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelhouse.analytics.factors import FactorInputs, screening_factors
from panelhouse.analytics.portfolio import PortfolioPolicy, select_holdings
from panelhouse.functions.sql import is_in, literal
from panelhouse.models.delisting import (
    build_delisting_dataset,
    predict_delisting_risk,
    compute_roc_auc,
)
from panelhouse.models.profit import compute_forecast_errors, forecast_profit
from panelhouse.operators.fundamentals import join_first_announcements
from panelhouse.periods import month_range, month_text
from panelhouse.plans.market import MarketData
from panelhouse.plans.store import ResearchStore
from panelhouse.runtime import materialize
from panelhouse.sources.feeds import DAILY, MONTH_END, PROVISIONAL, QUARTERLY, RETURNS


def build_factor_inputs(
    market: MarketData,
    snapshots_df: DataFrame,
    daily_columns: Sequence[str] = ("trd_amt",),
) -> FactorInputs:
    """Build factor inputs directly from landed deliveries, including all report versions."""
    return FactorInputs(
        snapshots=snapshots_df,
        daily=market.clean(DAILY, daily_columns),
        returns=market.clean(RETURNS),
        confirmed=market.dated(QUARTERLY),
        provisional=market.dated(PROVISIONAL),
    )


def build_portfolio(
    store: ResearchStore,
    factors_df: DataFrame,
    month: str | None = None,
    policy: PortfolioPolicy | None = None,
) -> DataFrame:
    """Overwrite one month of ``model_portfolio``, or all months by default; return the table."""
    table = store.derived("model_portfolio", "base_mt")
    if month is None:
        return table.overwrite(select_holdings(factors_df, policy))
    month_filter = f"base_mt = {literal(month_text(month))}"
    table.replace(
        month_filter, select_holdings(factors_df.filter(month_filter), policy)
    )
    return table.read()


def forecast_confirmed_profit(
    market: MarketData, store: ResearchStore, train_until: date
) -> DataFrame:
    """Forecast later quarters' profit and write errors to the ``profit_forecast_errors`` report."""
    announcements_df = join_first_announcements(
        market.dated(QUARTERLY), market.dated(PROVISIONAL)
    )
    forecast_df = forecast_profit(announcements_df, train_until)
    store.report("profit_forecast_errors").overwrite(
        compute_forecast_errors(forecast_df)
    )
    return forecast_df


def score_delisting_risk(
    market: MarketData,
    store: ResearchStore,
    training_months: tuple[str, str],
    scored_months: tuple[str, str],
) -> DataFrame:
    """Train the delisting model on ``training_months`` and score ``scored_months``.

    Writes the ROC AUC to the ``delisting_roc`` report. Labels look three months ahead, so leave
    a three-month gap between the two ranges to avoid leakage.
    """
    snapshots_df = materialize(market.snapshots())
    factors_df = screening_factors(build_factor_inputs(market, snapshots_df))
    scored_df = predict_delisting_risk(
        build_delisting_dataset(snapshots_df, factors_df, market.usable(MONTH_END)),
        training=is_in("base_mt", month_range(*training_months)),
        scoring=is_in("base_mt", month_range(*scored_months)),
    )
    store.report("delisting_roc").overwrite(compute_roc_auc(scored_df))
    return scored_df
