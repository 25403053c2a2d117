"""Predict a quarter's confirmed operating profit from its first announcement.

Announcements overstate profit, especially in the fourth quarter, when audits and write-downs
occur. The model is the median revision, as a share of announced revenue, for each quarter of
the year; the median minimises absolute error and is robust to restatements.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from panelhouse.functions.sql import literal, map_lookup
from panelhouse.operators.ordering import compute_exact_medians
from panelhouse.runtime import materialize

_ALL_SEASONS = 0


def forecast_profit(
    announcements: DataFrame, train_until: date, prior_weight: int = 10
) -> DataFrame:
    """Train on rows through ``train_until`` and return later rows with ``predicted_profit``.

    Each quarter's median is shrunk towards the overall median, which counts as ``prior_weight``
    extra samples. With no training data, the prediction is the announced profit.
    """
    samples = materialize(
        announcements.filter(
            "first_revenue > 0 AND first_op_profit IS NOT NULL AND op_profit IS NOT NULL"
        ).selectExpr(
            "sym_cd", "base_dt", "first_revenue", "first_op_profit", "op_profit"
        )
    )
    is_training = f"base_dt <= {literal(train_until)}"
    revision_rate = map_lookup(
        "quarter(base_dt)",
        _estimate_revision_rates(samples.filter(is_training), prior_weight),
    )
    return samples.filter(f"NOT {is_training}").selectExpr(
        "*", f"first_op_profit + first_revenue * {revision_rate} AS predicted_profit"
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the model and announcement median absolute errors, scaled by revenue."""

    def median_error_expr(estimate_col: str) -> str:
        return f"percentile_approx(abs(double({estimate_col}) - op_profit) / first_revenue, 0.5)"

    return forecast.selectExpr(
        "count(*) AS n_cases",
        f"{median_error_expr('predicted_profit')} AS model_error",
        f"{median_error_expr('first_op_profit')} AS announcement_error",
    )


def _estimate_revision_rates(
    train_df: DataFrame, prior_weight: int
) -> dict[int, float]:
    rates = train_df.selectExpr(
        f"explode(array(quarter(base_dt), {_ALL_SEASONS})) AS season",
        "(double(op_profit) - first_op_profit) / first_revenue AS rate",
    )
    # Collects at most five rows: one per quarter plus the overall median.
    medians = compute_exact_medians(rates, "season", "rate").collect()
    quarter_stats = {quarter: (count, median) for quarter, count, median in medians}
    _, overall_median = quarter_stats.pop(_ALL_SEASONS, (0, 0.0))
    smoothed_rates = {
        quarter: (count * median + prior_weight * overall_median)
        / (count + prior_weight)
        for quarter, (count, median) in quarter_stats.items()
    }
    return {
        quarter: smoothed_rates.get(quarter, overall_median) for quarter in range(1, 5)
    }
