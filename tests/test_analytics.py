"""Check statistics with no SQL equivalent against NumPy references and error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelhouse.analytics import cross_section, portfolio, returns, sketches
from panelhouse.analytics.factors import FACTORS
from panelhouse.operators.skew import TASK_ROWS_CONF
from panelhouse.operators.splits import adjust_for_splits
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.periods import year_span
from panelhouse.queries.statements import prepend_ctes
from tests.building import make_df
from tests.comparing import find_query, collect_sorted_rows, run_sql

FACTOR_DDL = "base_mt string, sym_cd string, " + ", ".join(
    f"{name} double" for name in FACTORS
)
MONTHLY_DDL = "ret_mt string, sym_cd string, ret double"
RETURNS_DDL = "sym_cd string, base_dt date, ret double"


def approx(expected):
    if isinstance(expected, tuple):
        return tuple(
            approx(value) if isinstance(value, float) else value for value in expected
        )
    return pytest.approx(expected, rel=1e-8, abs=1e-12)


def assert_rank_error(
    values: np.ndarray, estimate: float, quantile: float, max_error: float
) -> None:
    assert (values < estimate).sum() <= (quantile + max_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - max_error) * len(values) - 1


def reference_trimmed_stats(values: np.ndarray) -> tuple:
    inliers, n_passes = values, 0
    while (
        np.ptp(inliers)
        and (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        n_passes = n_passes + 1
    stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
    return (
        len(values),
        len(inliers),
        n_passes,
        inliers.min(),
        inliers.max(),
        inliers.mean(),
        stddev,
    )


def reference_capped_weights(market_caps: np.ndarray) -> list[float]:
    market_caps = market_caps[market_caps > 0].astype(float)
    weights = market_caps / market_caps.sum()
    max_weight = 3 / max(len(market_caps), 1)
    while (weights > max_weight).any():
        is_capped = weights >= max_weight
        weights = np.where(
            is_capped,
            max_weight,
            market_caps
            * (1 - is_capped.sum() * max_weight)
            / market_caps[~is_capped].sum(),
        )
    return list(weights)


@pytest.fixture(scope="module")
def landed(rough_landing):
    """Return a function that runs a named statement or CTE on the landing data in DuckDB."""

    def run_reference_query(name: str, where: str = "true") -> pd.DataFrame:
        sql = prepend_ctes(f"-- uses: {name}\nFROM {name} WHERE {where}")
        return run_sql(sql, rough_landing).to_pandas()

    return run_reference_query


def test_outlier_trimming_iterates_until_convergence(spark):
    rng = np.random.default_rng(1)
    samples = {
        "2024-01": rng.standard_cauchy(400),
        "2024-02": np.full(30, 0.1),
        "2024-03": np.array([2.5]),
        "2024-04": np.array([*[0.0] * 40, 1.0, 1e3, -1e6, 1e12]),
    }
    rows = [
        (m, str(i), x, None, None, None)
        for m, xs in samples.items()
        for i, x in enumerate(xs)
    ]
    actual = collect_sorted_rows(
        cross_section.compute_trimmed_bounds(make_df(spark, FACTOR_DDL, rows))
    )
    for row, (month, values) in zip(actual, samples.items(), strict=True):
        assert row == approx((month, "log_cap", *reference_trimmed_stats(values)))
    assert cross_section.compute_trimmed_bounds(
        make_df(spark, FACTOR_DDL, [])
    ).isEmpty()


def test_premia_match_least_squares_or_are_null_for_degenerate_input(spark):
    rng = np.random.default_rng(2)
    x = rng.normal([25, 0.01, 0.8, 0], [1.5, 0.02, 0.5, 0.1], (80, 4))
    y = x @ [0.01, 0.5, -0.02, 0.1] + rng.normal(0, 0.05, 80)
    months = {
        "fits": (x, y),
        "too few": (x[:29], y[:29]),
        "collinear": (np.c_[x[:, :3], 0.3 * x[:, 0] - x[:, 2]], y),
        "constant factor": (np.c_[x[:, :3], np.full(80, 0.1)], y),
        "constant returns": (x, np.full(80, 0.07)),
    }
    factors = [
        (m, str(i), *row) for m, (xs, _) in months.items() for i, row in enumerate(xs)
    ]
    factors += [
        ("fits", "gap", 1.0, None, 1.0, 1.0),
        ("no returns", "0", 1.0, 1.0, 1.0, 1.0),
    ]
    monthly_returns = [
        (m, str(i), ret) for m, (_, ys) in months.items() for i, ret in enumerate(ys)
    ]
    fitted = cross_section.fit_factor_regressions(
        make_df(spark, FACTOR_DDL, factors),
        make_df(spark, MONTHLY_DDL, [*monthly_returns, ("fits", "gap", 9.0)]),
    ).toPandas()

    coefficients, (rss,), *_ = np.linalg.lstsq(np.c_[np.ones(80), x], y)
    valid_fit = (
        fitted[fitted.base_mt == "fits"].set_index("term").loc[["intercept", *FACTORS]]
    )
    assert list(valid_fit.premium) == approx(list(coefficients))
    assert list(valid_fit.r_squared) == approx([1 - rss / (80 * y.var())] * 5)
    degenerate_fits = fitted[fitted.base_mt != "fits"]
    assert len(degenerate_fits) == 25 and degenerate_fits[
        ["premium", "r_squared"]
    ].isna().all(axis=None)
    assert set(fitted.n_symbols) == {0, 29, 80}


def test_capped_weights_match_iterative_redistribution(spark, any_group_size):
    rng = np.random.default_rng(3)
    market_caps = {
        "2024-01": np.exp(rng.normal(25, 3, 200)).astype(np.int64),
        "2024-02": np.array([10**18 - 1] * 10 + [1] * 40 + [0]),
        "2024-03": np.array([5, 1000]),
        "2024-04": np.array([0]),
    }
    rows = [
        (m, f"{i:03d}", cap)
        for m, values in market_caps.items()
        for i, cap in enumerate(values)
    ]
    holdings = make_df(spark, "base_mt string, sym_cd string, mkt_cap bigint", rows)
    expected = [
        weight
        for values in market_caps.values()
        for weight in reference_capped_weights(values)
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(portfolio.compute_capped_weights(holdings))
    ] == approx(expected)


def test_capped_weights_match_reference_on_landing_data(spark, rough_landing, landed):
    caps_by_month = (
        landed("snapshots", "sym_obj").sort_values("sym_cd").groupby("base_mt").mkt_cap
    )
    actual = collect_sorted_rows(
        find_query("capped_index_weights")(spark, rough_landing)
    )
    expected = [
        weight
        for _, caps in caps_by_month
        for weight in reference_capped_weights(caps.to_numpy())
    ]
    assert [row[-1] for row in actual] == approx(expected)


def test_outlier_trimming_matches_reference_on_landing_data(
    spark, rough_landing, landed
):
    groups = landed("factor_values").groupby(["base_mt", "factor"]).amount
    assert collect_sorted_rows(
        find_query("factor_outlier_trimming")(spark, rough_landing)
    ) == [
        approx((*key, *reference_trimmed_stats(values.to_numpy())))
        for key, values in groups
    ]


def test_premia_match_least_squares_on_landing_data(spark, rough_landing, landed):
    monthly_returns = landed("monthly_excess_returns").rename(
        columns={"ret_mt": "base_mt"}
    )
    observations = (
        landed("filter_factors_table")
        .merge(monthly_returns)
        .dropna(subset=list(FACTORS))
    )
    actual = find_query("factor_premia")(spark, rough_landing).toPandas()
    premia = actual.pivot(index="base_mt", columns="term", values="premium")
    for month, rows in observations.groupby("base_mt"):
        coefficients, *_ = np.linalg.lstsq(
            np.c_[np.ones(len(rows)), rows[list(FACTORS)]], rows.ret
        )
        assert list(premia.loc[month, ["intercept", *FACTORS]]) == approx(
            list(coefficients)
        )


def test_portfolio_selects_top_scoring_liquid_symbols(spark):
    rng = np.random.default_rng(4)
    universe = pd.DataFrame(rng.standard_t(2, (150, 4)), columns=FACTORS).mask(
        rng.random((150, 4)) < 0.15
    )
    universe = universe.assign(
        base_mt="2024-01",
        sym_cd=[f"{i:06d}" for i in range(150)],
        sec_krx=["alone", *rng.choice(["a", "b"], 149)],
        mkt_cap=rng.integers(1, 100, 150) ** 4,
        avg_trd_amt=rng.choice([1e9, 1e9, 1e9, 5.0, np.nan], 150),
    )
    policy = portfolio.PortfolioPolicy()
    holdings = portfolio.select_holdings(
        spark.createDataFrame(universe), policy
    ).toPandas()

    liquid = universe[universe.avg_trd_amt >= policy.min_traded_value].set_index(
        "sym_cd"
    )
    z_scores = liquid.groupby("sec_krx")[list(FACTORS)].transform(
        lambda x: (x - x.mean()) / x.std()
    )
    scores = (z_scores.clip(-3, 3) * pd.Series(policy.tilts)).sum(axis=1)
    scores = scores[liquid[list(FACTORS)].count(axis=1) >= policy.min_factors]
    top_scores = scores.nlargest(-(-len(scores) // 5))
    holdings = holdings.sort_values("rank_no")
    assert list(holdings.sym_cd) == list(top_scores.index)
    assert list(holdings.score) == approx(list(top_scores))
    assert holdings.weight.sum() == approx(1) and holdings.weight.max() <= 3 / len(
        holdings
    )


def test_model_portfolio_is_fully_invested_and_matches_backtest_returns(
    spark, rough_landing, landed
):
    holdings = find_query("model_portfolio")(spark, rough_landing).toPandas()
    eligible = landed("snapshots", "sym_obj")
    assert len(holdings.merge(eligible, on=["base_mt", "sym_cd"])) == len(holdings)
    assert dict(holdings.groupby("base_mt").weight.sum()) == approx(
        dict.fromkeys(eligible.base_mt, 1)
    )
    monthly_returns = landed("monthly_excess_returns").rename(
        columns={"ret_mt": "base_mt"}
    )
    holdings = holdings.merge(monthly_returns, how="left")
    backtest_df = find_query("model_portfolio_back_test")(spark, rough_landing)
    expected = (holdings.weight * holdings.ret).groupby(holdings.base_mt).sum()
    assert dict(collect_sorted_rows(backtest_df, "base_mt", "gross_ret")) == approx(
        dict(expected)
    )


def test_backtest_deducts_rebalancing_costs(spark):
    holdings = [("2024-01", "A", 0.5), ("2024-01", "B", 0.5)]
    holdings += [("2024-02", "A", 0.4), ("2024-02", "C", 0.6)]
    monthly_returns = [
        ("2024-01", "A", 0.5),
        ("2024-02", "A", -1.0),
        ("2024-02", "B", 7.0),
    ]
    result = portfolio.run_backtest(
        make_df(spark, "base_mt string, sym_cd string, weight double", holdings),
        make_df(spark, MONTHLY_DDL, monthly_returns),
        make_df(spark, RETURNS_DDL, []),
        cost_rate=0.01,
    )
    january, february = collect_sorted_rows(
        result, "base_mt", "traded", "gross_ret", "net_ret", "net_growth"
    )
    assert january == approx(("2024-01", 1.0, 0.25, 0.24, 1.24))
    assert february == approx(("2024-02", 0.2 + 0.4 + 0.6, -0.4, -0.412, 1.24 * 0.588))


@pytest.fixture(scope="module")
def calendar(spark) -> TradingCalendar:
    return TradingCalendar(spark, year_span(2023), [])


def test_volatility_is_exactly_zero_after_outlier_leaves_window(spark, calendar):
    days = calendar.entries()[:130]
    stock_returns = make_df(
        spark, RETURNS_DDL, [("A", d, 1e12 if d == days[3] else 0.1) for d in days]
    )
    daily_df = make_df(
        spark, "sym_cd string, base_dt date, trd_amt bigint", [("A", days[0], 8)]
    )
    actual = collect_sorted_rows(
        returns.compute_rolling_metrics(stock_returns, daily_df, calendar)
    )
    assert [row[2] for row in actual] == [min(n + 1, 60) for n in range(130)]
    assert [row[3] for row in actual[:19]] == [None] * 19
    assert actual[62][3] == approx(np.std([1e12] + [0.1] * 59, ddof=1))
    assert [row[3] for row in actual[63:]] == [0.0] * 67
    assert [row[4] for row in actual] == [8.0] * 60 + [None] * 70


@pytest.mark.parametrize("n_symbols", [400, 1600])
def test_rolling_partition_size_is_bounded_regardless_of_symbol_count(
    spark, calendar, n_symbols
):
    days = calendar.entries()[:2]
    stock_returns = make_df(
        spark, RETURNS_DDL, [(str(n), d, 0.1) for n in range(n_symbols) for d in days]
    )
    daily_df = stock_returns.selectExpr("sym_cd", "base_dt", "8L AS trd_amt")
    spark.conf.set(TASK_ROWS_CONF, "200")
    metrics_df = returns.compute_rolling_metrics(stock_returns, daily_df, calendar)
    spark.conf.unset(TASK_ROWS_CONF)
    partition_ids = [
        row[0] for row in metrics_df.selectExpr("spark_partition_id()", "*").collect()
    ]
    assert (
        len(partition_ids) == 2 * n_symbols and np.bincount(partition_ids).max() <= 200
    )


def test_adjusts_prices_for_splits_but_not_share_issuance(spark, calendar):
    # A 10-for-1 split across a null price, a cash offering that doubles shares, then a reverse split.
    quotes = [(1000, 10), (None, 10), (102, 100), (100, 200), (500, 40)]
    daily_df = make_df(
        spark,
        "sym_cd string, base_dt date, volume bigint, close_px bigint, shares_out bigint",
        [("A", d, 10, *quote) for d, quote in zip(calendar.entries(), quotes)],
    )
    _, _, ratios, closes, volumes = zip(
        *collect_sorted_rows(adjust_for_splits(daily_df))
    )
    assert ratios == (1, 1, 10, 1, 0.2)
    assert closes == approx((500.0, None, 510.0, 500.0, 500.0))
    assert volumes == approx((20.0, 20.0, 2.0, 2.0, 10.0))


def test_market_model_handles_constant_series(spark, calendar):
    days = calendar.entries()[:100]
    snapshots = make_df(
        spark,
        "base_mt string, sym_cd string, base_dt date, sym_obj boolean",
        [("2023-06", symbol, days[-1], True) for symbol in ("flat", "silent")],
    )
    constant_returns = make_df(spark, RETURNS_DDL, [("flat", d, 0.1) for d in days])
    market_returns = make_df(
        spark, RETURNS_DDL, [("I.001", d, d.day / 1000) for d in days]
    )
    assert collect_sorted_rows(
        returns.fit_market_models(snapshots, constant_returns, market_returns, calendar)
    ) == [
        approx(("2023-06", "flat", 100, 0.1, 0.0, None)),
        ("2023-06", "silent", 0, None, None, None),
    ]
    assert (
        collect_sorted_rows(
            returns.fit_market_models(
                snapshots, constant_returns, constant_returns, calendar
            ),
            "beta",
        )
        == [(None,)] * 2
    )


def test_sketches_stay_within_error_bounds(spark):
    df = spark.range(0, 240_000, numPartitions=8).selectExpr(
        "'feed' AS table_name",
        "string(id div 3) AS sym_cd",
        "add_months(DATE'2023-11-15', int(id % 4)) AS base_dt",
        "string(id % 4) AS base_mt",
        "true AS sym_obj",
        "abs(hash(id)) % 50000L AS mkt_cap",
        "IF(id % 7 = 0, NULL, hash(id) / 1e10) AS ret",
    )
    pdf = df.toPandas()
    for row in sketches.estimate_size_breakpoints(df).collect():
        market_caps = pdf.mkt_cap[pdf.base_mt == row.base_mt]
        assert_rank_error(market_caps, row.breakpoint, row.decile / 10, 0.001)
    for row in sketches.estimate_return_percentiles(df).collect():
        values = pdf.ret[pdf.base_dt == row.base_dt].dropna()
        assert row.n_returns == len(values)
        for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_rank_error(values, estimate, quantile, 0.001)
    coverage = collect_sorted_rows(sketches.estimate_symbol_coverage(df))
    assert [row[1:3] for row in coverage if row[1] == "Q"] == [
        ("Q", "2023-12"),
        ("Q", "2024-03"),
    ]
    for _, unit, period, n_rows, estimate in coverage:
        period_pdf = pdf
        if unit != "ALL":
            periods = pd.to_datetime(pdf.base_dt).dt.to_period(unit)
            period_pdf = pdf[periods == pd.Period(period, unit)]
        assert n_rows == len(period_pdf)
        assert estimate == pytest.approx(period_pdf.sym_cd.nunique(), rel=0.03)


def test_sketches_stay_within_error_bounds_on_landing_data(
    spark, rough_landing, landed
):
    def run_query(name: str) -> list:
        return find_query(name)(spark, rough_landing).collect()

    caps_by_month = landed("snapshots", "sym_obj").groupby("base_mt").mkt_cap
    deciles = run_query("approx_size_breakpoints")
    assert len(deciles) == 9 * len(caps_by_month)
    for row in deciles:
        assert_rank_error(
            caps_by_month.get_group(row.base_mt), row.breakpoint, row.decile / 10, 0.001
        )

    returns_by_date = (
        landed("clean_returns", "NOT is_index AND ret IS NOT NULL")
        .groupby("base_dt")
        .ret
    )
    percentiles = run_query("approx_return_tails")
    assert {row.base_dt: row.n_returns for row in percentiles} == dict(
        returns_by_date.size()
    )
    for row in percentiles:
        assert_rank_error(returns_by_date.get_group(row.base_dt), row.p50, 0.5, 0.001)

    rows_by_source = landed("usable", "source <> 'index_returns'").groupby("source")
    totals = {
        row[0]: row[3:]
        for row in run_query("approx_symbol_coverage")
        if row.unit == "ALL"
    }
    assert totals == {
        name: (rows.n_copies.sum(), pytest.approx(rows.sym_cd.nunique(), abs=2))
        for name, rows in rows_by_source
    }
