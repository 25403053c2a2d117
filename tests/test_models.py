"""Test the ML models against brute-force baselines and on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelhouse import MarketData
from panelhouse.models.clusters import cluster_series
from panelhouse.models.delisting import (
    build_delisting_dataset,
    predict_delisting_risk,
    compute_roc_auc,
)
from panelhouse.models.peers import find_nearest_peers
from panelhouse.models.profit import forecast_profit
from panelhouse.models.risk_factors import compute_principal_components
from panelhouse.models.series import build_normalized_series
from panelhouse.periods import month_range, year_span
from panelhouse.queries import factors, returns
from panelhouse.runtime import materialize
from panelhouse.sources.feeds import RETURNS
from tests.building import day, make_df, parse_timestamp
from tests.comparing import collect_sorted_rows, run_with_store

SERIES_DDL = "sym_cd string, series array<double>"
CASES_DDL = "sym_cd string, base_dt date, first_revenue long, first_op_profit long, op_profit long"


@pytest.fixture(scope="module")
def market(spark, large_landing) -> MarketData:
    return MarketData(spark, large_landing)


@pytest.fixture
def run(spark, large_landing, tmp_path):
    return lambda query: run_with_store(query, spark, large_landing, tmp_path)


@pytest.fixture(scope="module")
def days(market):
    return market.calendar.entries("D", year_span(2023))


@pytest.fixture(scope="module")
def series(market, days):
    return materialize(
        build_normalized_series(market.clean(RETURNS, span=year_span(2023)), days)
    )


@pytest.fixture(scope="module")
def matrix(series) -> pd.DataFrame:
    series_pdf = series.toPandas()
    return pd.DataFrame(np.stack(series_pdf.series), index=series_pdf.sym_cd)


def test_normalization_fills_gaps_and_drops_short_or_constant_series(spark):
    trading_days = [day(f"2023-01-{n:02d}") for n in (5, 6, 9, 10, 11)]
    returns_by_symbol = {
        "gappy": [None, 0.1, None, -0.3, 0.0],
        "steady with gaps": [0.1, 0.1, 0.1, None, None],
        "constant": [0.1] * 5,
        "zero": [0.0, 0.0, 0.0, None, None],
        "short": [0.1, 0.2, None, None, None],
    }
    rows = [
        (code, d, ret)
        for code, rets in returns_by_symbol.items()
        for d, ret in zip(trading_days, rets)
    ]
    daily_df = make_df(spark, "sym_cd string, base_dt date, ret double", rows)
    actual = dict(
        collect_sorted_rows(build_normalized_series(daily_df, trading_days, min_days=3))
    )
    assert set(actual) == {"gappy", "steady with gaps"}
    for code, vector in actual.items():
        centred = (
            dense := np.array([ret or 0.0 for ret in returns_by_symbol[code]])
        ) - dense.mean()
        np.testing.assert_allclose(vector, centred / np.linalg.norm(centred))


@pytest.mark.parametrize(
    ("settings", "allowed_shortfall"),
    [
        (None, 0.04),
        ({"block_size": 48}, 0.04),
        ({"tolerance": 0.002, "n_probes": 1000}, 0.002),
    ],
)
def test_approximate_peers_are_close_to_exact_peers(
    run, series, matrix, settings, allowed_shortfall
):
    peers = (
        find_nearest_peers(series, **settings)
        if settings
        else run(returns.approx_return_peers)[0]
    )
    peers = peers.toPandas().sort_values(["sym_cd", "peer_rank"])
    exact_corr = (
        matrix.loc[peers.sym_cd].to_numpy() * matrix.loc[peers.peer_cd].to_numpy()
    ).sum(axis=1)
    np.testing.assert_allclose(peers.correlation, exact_corr, atol=1e-9)
    assert list(peers.peer_rank) == [1, 2, 3, 4, 5] * len(matrix)
    assert not peers.duplicated(["sym_cd", "peer_cd"]).any()
    assert (peers.sym_cd != peers.peer_cd).all()
    assert (np.diff(exact_corr.reshape(-1, 5)) <= 1e-9).all()
    top_corr = np.sort(matrix.to_numpy() @ matrix.to_numpy().T)[:, -6:-1]
    assert top_corr.mean() - exact_corr.mean() <= allowed_shortfall
    fifth_best_corr = top_corr[matrix.index.get_indexer(peers.sym_cd), 0]
    assert (exact_corr >= fifth_best_corr - 1e-9).mean() >= 0.9


def test_peer_search_falls_back_to_exact_after_max_passes(series, matrix):
    peers = find_nearest_peers(series, block_size=300, max_passes=0).toPandas()
    actual = peers.pivot(index="sym_cd", columns="peer_rank", values="correlation").loc[
        matrix.index
    ]
    expected = np.sort(matrix.to_numpy() @ matrix.to_numpy().T)[:, -2:-7:-1]
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_many_identical_series_get_distinct_peers(spark):
    identical_df = make_df(
        spark, SERIES_DDL, [(f"{i:03d}", [0.6, -0.8]) for i in range(100)]
    )
    pairs = collect_sorted_rows(
        find_nearest_peers(identical_df, block_size=12), "sym_cd", "peer_cd"
    )
    assert len({pair for pair in pairs if pair[0] != pair[1]}) == len(pairs) == 500


@pytest.mark.parametrize("n_symbols", [0, 1, 3])
def test_models_handle_empty_and_small_inputs(spark, n_symbols):
    series_df = make_df(
        spark,
        SERIES_DDL,
        [(str(i), list(row)) for i, row in enumerate(np.eye(3)[:n_symbols])],
    )
    assert find_nearest_peers(series_df).count() == n_symbols * (n_symbols - 1)
    assert (
        collect_sorted_rows(cluster_series(series_df), "sq_distance")
        == [(0.0,)] * n_symbols
    )
    assert compute_principal_components(
        series_df, [day(f"2023-01-0{n}") for n in (2, 3, 4)]
    ).isEmpty()


def test_identical_series_share_a_cluster_in_small_inputs(spark):
    series_df = make_df(
        spark, SERIES_DDL, [("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [0.0, 1.0])]
    )
    clusters = dict(
        collect_sorted_rows(cluster_series(series_df), "sym_cd", "cluster_no")
    )
    assert clusters["a"] == clusters["b"] != clusters["c"]
    assert collect_sorted_rows(cluster_series(series_df.where("sym_cd < 'c'"))) == [
        ("a", 0, 0.0),
        ("b", 0, 0.0),
    ]


def test_principal_components_match_singular_vectors(run, matrix):
    components_pdf = run(returns.statistical_risk_factors)[0].toPandas()
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    scores = components_pdf.pivot(
        index="component", columns="base_dt", values="score"
    ).to_numpy()
    np.testing.assert_allclose(abs(scores @ vectors[:3].T), np.eye(3), atol=1e-9)
    variance_ratios = components_pdf.groupby("component").explained_share.first()
    np.testing.assert_allclose(variance_ratios, singular_values[:3] ** 2 / len(matrix))
    assert set(components_pdf.n_symbols) == {len(matrix)}


def test_clusters_converge_close_to_best_of_ten_kmeans_runs(run, matrix):
    points = matrix.to_numpy()
    rng = np.random.default_rng(0)

    def compute_sq_distances(labels: np.ndarray) -> pd.DataFrame:
        centroids = matrix.groupby(labels).mean()
        return pd.DataFrame(
            {
                label: ((points - centroid.to_numpy()) ** 2).sum(1)
                for label, centroid in centroids.iterrows()
            }
        )

    def compute_kmeans_inertia() -> float:
        labels = (points @ rng.choice(points, 12, replace=False).T).argmax(axis=1)
        while (
            (nearest := compute_sq_distances(labels).idxmin(axis=1).to_numpy())
            != labels
        ).any():
            labels = nearest
        return compute_sq_distances(labels).min(axis=1).sum()

    clusters_pdf = (
        run(returns.return_clusters)[0].toPandas().set_index("sym_cd").loc[matrix.index]
    )
    sq_distances = compute_sq_distances(clusters_pdf.cluster_no.to_numpy())
    assigned_distances = [
        sq_distances.at[row, label] for row, label in enumerate(clusters_pdf.cluster_no)
    ]
    np.testing.assert_allclose(clusters_pdf.sq_distance, assigned_distances, atol=1e-9)
    assert clusters_pdf.cluster_no.between(0, 11).all()
    assert (sq_distances.min(axis=1) == assigned_distances).mean() >= 0.97
    total_ss = ((points - points.mean(axis=0)) ** 2).sum()
    assert total_ss - sum(assigned_distances) >= 0.8 * (
        total_ss - min(compute_kmeans_inertia() for _ in range(10))
    )


def test_profit_forecast_beats_announcement_on_held_out_quarters(run):
    forecast_df, store = run(factors.confirmed_profit_forecast)
    forecast_pdf = forecast_df.toPandas()
    assert forecast_pdf.base_dt.min() == day("2023-03-31")
    model_error, baseline_error = (
        (
            (forecast_pdf[estimate_col] - forecast_pdf.op_profit).abs()
            / forecast_pdf.first_revenue
        ).median()
        for estimate_col in ("predicted_profit", "first_op_profit")
    )
    assert model_error <= 0.5 * baseline_error
    (metrics,) = collect_sorted_rows(store.report("profit_forecast_errors").read())
    assert metrics == pytest.approx(
        (len(forecast_pdf), model_error, baseline_error), rel=0.01
    )


@pytest.mark.parametrize(
    "revisions", [[3 * 10**7, 5 * 10**7], [1, 2, 2, 3, 9], [1, 1, 2, 4]]
)
def test_profit_forecast_learns_median_of_raw_revision_rates(spark, revisions):
    samples = [
        (str(i), day("2022-03-31"), 10**7, 0, value)
        for i, value in enumerate(revisions)
    ]
    samples = make_df(
        spark, CASES_DDL, [*samples, ("later", day("2023-03-31"), 10**7, 0, 0)]
    )
    predicted = forecast_profit(samples, day("2022-12-31")).first().predicted_profit
    assert predicted == pytest.approx(np.median(revisions))


def test_profit_forecast_fits_only_on_training_samples(spark):
    invalid_samples = [
        ("C", day("2022-06-30"), 0, 1, 99),
        ("C", day("2023-06-30"), 100, None, 1),
    ]

    def predict(held_out_profit: int, train_until: str) -> list[float]:
        samples = [
            ("A", day("2022-03-31"), 100, 20, 10),
            ("B", day("2023-09-29"), 200, 50, held_out_profit),
        ]
        forecast_df = forecast_profit(
            make_df(spark, CASES_DDL, samples + invalid_samples), day(train_until)
        )
        return [
            value
            for _, value in collect_sorted_rows(
                forecast_df, "sym_cd", "predicted_profit"
            )
        ]

    assert predict(0, "2022-12-31") == predict(999, "2022-12-31") == pytest.approx([30])
    assert predict(0, "2020-12-31") == [20, 50]


def test_roc_auc_is_exact_for_tiny_scores_and_ties(spark):
    samples = [(True, 4e-7), (False, 1e-8), (False, 4e-7), (True, 4.1e-7)]
    summary_df = compute_roc_auc(
        make_df(spark, "left_listing boolean, risk double", samples)
    )
    assert collect_sorted_rows(summary_df) == [(4, 2, 3.5 / 4)]


def test_delisting_model_has_high_auc_on_held_out_months(run):
    scored_df, store = run(factors.delisting_risk_model)
    scored_pdf = scored_df.toPandas()
    assert sorted(set(scored_pdf.base_mt)) == month_range("2023-11", "2024-03")
    pos_scores, neg_scores = (
        scored_pdf.risk[scored_pdf.left_listing == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert scored_pdf.risk.between(0, 1).all() and auc >= 0.9
    (metrics,) = collect_sorted_rows(store.report("delisting_roc").read())
    assert metrics == pytest.approx((len(scored_pdf), len(pos_scores), auc), abs=1e-12)


def test_delisting_model_ignores_future_notices_and_handles_null_features(spark):
    january = day("2023-01-31")
    april = day("2023-04-28")
    listings = [
        ("stays", january, "2023-02"),
        ("stays", april, "2023-05"),
        ("goes", january, "2023-02"),
    ]
    snapshots_df = make_df(
        spark, "sym_cd string, base_dt date, base_mt string", listings
    )
    feature_cols = (
        "log_cap",
        "earnings_yield",
        "book_to_price",
        "ret_1m",
        "avg_trd_amt",
    )
    features_df = snapshots_df.where("base_mt = '2023-02'").selectExpr(
        "base_mt", "sym_cd", *(f"double(NULL) AS {name}" for name in feature_cols)
    )
    notices_df = make_df(
        spark,
        "sym_cd string, base_dt date, recv_ts timestamp_ntz, delivery_id bigint, on_watch boolean",
        [
            ("goes", january, parse_timestamp("2023-01-31T23:59"), 1, True),
            ("stays", january, parse_timestamp("2023-02-01"), 2, True),
        ],
    )
    samples_df = build_delisting_dataset(snapshots_df, features_df, notices_df)
    assert collect_sorted_rows(samples_df, "sym_cd", "on_watch", "left_listing") == [
        ("goes", True, True),
        ("stays", None, False),
    ]
    assert collect_sorted_rows(
        predict_delisting_risk(samples_df, training="false", scoring="true"), "risk"
    ) == [
        (0.5,),
        (0.5,),
    ]
