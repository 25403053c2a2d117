"""Capped weighting, monthly model portfolio construction, backtesting and attribution."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.analytics.cross_section import with_z_scores
from panelhouse.analytics.returns import with_index_comparison, with_holding_return
from panelhouse.functions.dates import application_month
from panelhouse.functions.sql import literal, map_lookup
from panelhouse.operators.ordering import OrderedScan, with_row_number
from panelhouse.runtime import materialize

# Factor -> weight in the score. Favors value most, then small caps and short-term reversal.
DEFAULT_TILTS = {
    "earnings_yield": 0.35,
    "book_to_price": 0.35,
    "log_cap": -0.15,
    "ret_1m": -0.15,
}


@dataclass(frozen=True)
class PortfolioPolicy:
    """Screening, scoring, selection and weighting parameters for the model portfolio."""

    min_traded_value: float = 10_000_000.0
    min_factors: int = 3
    tilts: Mapping[str, float] = field(default_factory=DEFAULT_TILTS.copy)
    max_z_score: float = 3.0
    held_percent: int = 20
    max_weight_multiple: float = 3.0


def compute_capped_weights(holdings: DataFrame, max_multiple: float = 3.0) -> DataFrame:
    """Weight each month's holdings by ``mkt_cap``, capped at ``max_multiple`` times equal weight.

    Iteratively redistributing excess weight converges to ``min(ceiling, k * mkt_cap)`` with one
    ``k`` per month. If exactly the ``m`` smallest holdings are uncapped, they share the remaining
    weight, which gives a candidate for ``k``. The largest candidate is the solution, so a single
    ordered scan replaces the iteration.
    """
    if max_multiple < 1:
        raise ValueError("weights below the equal weight cannot add up to 1")
    holdings = materialize(holdings.filter("mkt_cap > 0"))
    # One row per month, like ``scale_factors`` below, so small enough to broadcast.
    monthly_totals = holdings.groupBy("base_mt").agg(
        expr("count(*) AS n_holdings"),
        expr("sum(double(mkt_cap)) AS total_cap"),
        expr(f"{literal(float(max_multiple))} / count(*) AS ceiling"),
    )
    ascending_cap_scan = OrderedScan(
        ["base_mt"],
        ["mkt_cap", "sym_cd"],
        sums={"n_free": "1L", "free_cap": "double(mkt_cap)"},
    )
    scale_factors = (
        ascending_cap_scan.apply(holdings.selectExpr("base_mt", "sym_cd", "mkt_cap"))
        .join(broadcast(monthly_totals), "base_mt")
        .groupBy("base_mt", "total_cap", "ceiling")
        .agg(expr("max((1 - (n_holdings - n_free) * ceiling) / free_cap) AS scale"))
    )
    return holdings.join(broadcast(scale_factors), "base_mt").selectExpr(
        *holdings.columns,
        "mkt_cap / total_cap AS raw_weight",
        "least(ceiling, scale * mkt_cap) AS weight",
    )


def select_holdings(
    factors: DataFrame, policy: PortfolioPolicy | None = None
) -> DataFrame:
    """Build each month's model portfolio from the screening and factor table.

    Illiquid symbols are filtered out. The rest are scored by the tilt-weighted sum of their
    clipped, sector-neutral z-scores, with missing z-scores treated as 0 (the mean). The top
    ``held_percent`` of symbols with enough factors are selected and given capped market-cap weights.
    """
    policy = policy or PortfolioPolicy()
    liquid = factors.filter(
        f"mkt_cap > 0 AND avg_trd_amt >= {literal(policy.min_traded_value)}"
    )
    z_limit = literal(policy.max_z_score)
    clipped = f"greatest(-{z_limit}, least({z_limit}, coalesce(z_score, 0)))"
    # Round so that floating-point summation order cannot change a rank.
    score = f"round(coalesce(sum({map_lookup('factor', policy.tilts)} * {clipped}), 0), 10) AS score"
    scored = materialize(
        with_z_scores(liquid, "mkt_cap")
        .groupBy("base_mt", "sym_cd", "sec_krx", "mkt_cap")
        .agg(expr(score), expr("count(*) AS n_factors"))
        .filter(f"n_factors >= {policy.min_factors}")
        .selectExpr("*", "-score AS shortfall")
    )
    # One row per month, so small enough to broadcast.
    quotas = scored.groupBy("base_mt").agg(
        expr(f"(count(*) * {policy.held_percent} + 99) div 100 AS quota")
    )
    selected = (
        with_row_number(scored, ["base_mt"], ["shortfall", "sym_cd"], "rank_no")
        .join(broadcast(quotas), "base_mt")
        .filter("rank_no <= quota")
        .selectExpr("base_mt", "sym_cd", "sec_krx", "mkt_cap", "score", "rank_no")
    )
    return compute_capped_weights(selected, policy.max_weight_multiple).drop(
        "raw_weight"
    )


def run_backtest(
    holdings: DataFrame, monthly: DataFrame, index: DataFrame, cost_rate: float = 0.002
) -> DataFrame:
    """Compute monthly portfolio returns, gross and net of ``cost_rate`` charged on turnover.

    ``traded`` is two-way turnover: the weight bought plus the weight sold to rebalance from last
    month's drifted weights to this month's. A portfolio built from cash has a turnover of 1.
    """
    positions = materialize(
        with_holding_return(holdings, monthly).selectExpr(
            "base_mt",
            "sym_cd",
            "weight",
            "weight * (1 + coalesce(held_ret, 0)) AS end_value",
        )
    )
    # One row per month, so small enough to broadcast.
    monthly_totals = positions.groupBy("base_mt").agg(
        expr("count(*) AS n_holdings"), expr("sum(end_value) AS month_value")
    )
    negated_prior_weights = positions.join(
        broadcast(monthly_totals), "base_mt"
    ).selectExpr(
        f"{application_month('date(base_mt)')} AS base_mt",
        "sym_cd",
        "-try_divide(end_value, month_value) AS weight",
    )
    turnover = (
        positions.drop("end_value")
        .unionByName(negated_prior_weights)
        .groupBy("base_mt", "sym_cd")
        .agg(expr("abs(sum(weight)) AS traded"))
        .groupBy("base_mt")
        .agg(expr("sum(traded) AS traded"))
    )
    performance = monthly_totals.join(turnover, "base_mt").selectExpr(
        "base_mt",
        "n_holdings",
        "traded",
        "month_value - 1 AS gross_ret",
        f"month_value - 1 - {literal(float(cost_rate))} * traded AS net_ret",
    )
    return with_index_comparison(performance, index, "net_ret", "net_growth")


def compute_sector_attribution(
    holdings: DataFrame, snapshots: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Attribute each month's active return against the cap-weighted universe to sectors.

    ``allocation`` is the effect of over- or underweighting the sector, and ``selection`` is the
    effect of stock selection within it (Brinson and Fachler, 1985).
    """
    universe = snapshots.filter("sym_obj AND mkt_cap > 0").selectExpr(
        "base_mt",
        "sym_cd",
        "coalesce(sec_krx, '') AS sec_krx",
        "double(mkt_cap) AS cap",
    )
    weights = holdings.selectExpr("base_mt", "sym_cd", "weight")
    sector_stats = (
        with_holding_return(
            universe.join(weights, ["base_mt", "sym_cd"], "left"), monthly
        )
        .groupBy("base_mt", "sec_krx")
        .agg(
            expr("coalesce(sum(weight), 0) AS port_weight"),
            expr("sum(cap) AS cap"),
            expr(
                "try_divide(sum(weight * coalesce(held_ret, 0)), sum(weight)) AS port_ret"
            ),
            expr("sum(cap * coalesce(held_ret, 0)) / sum(cap) AS bench_ret"),
        )
    )
    # Each window partition has only one row per sector.
    month_window = "OVER (PARTITION BY base_mt)"
    return (
        sector_stats.selectExpr(
            "*",
            f"cap / sum(cap) {month_window} AS bench_weight",
            f"sum(cap * bench_ret) {month_window} / sum(cap) {month_window} AS universe_ret",
            f"sum(port_weight) {month_window} AS invested",
        )
        .filter("invested > 0")
        .selectExpr(
            "base_mt",
            "sec_krx",
            "port_weight",
            "bench_weight",
            "port_ret",
            "bench_ret",
            "round((port_weight - bench_weight) * (bench_ret - universe_ret), 10) AS allocation",
            "round(coalesce(port_weight * (port_ret - bench_ret), 0), 10) AS selection",
        )
    )
