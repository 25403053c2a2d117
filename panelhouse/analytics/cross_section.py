"""Monthly cross-sectional statistics.

Each month holds a fixed fraction of all rows regardless of the number of symbols, so it may not
fit in a single task. Groups are therefore reduced by partial aggregation or sorted in slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.analytics.factors import FACTORS, unpivot_factors
from panelhouse.analytics.returns import (
    CAP_WEIGHTED_RETURN,
    EQUAL_WEIGHTED_RETURN,
    with_holding_return,
)
from panelhouse.functions.sql import literal, variance
from panelhouse.operators.ordering import with_count_below, with_row_number
from panelhouse.operators.skew import lookup_join
from panelhouse.runtime import materialize

# Ranks compare rounded values, so that the order of floating-point operations cannot break a tie.
_RANKED_VALUE = "round(value, 10) AS ranked_value"
_MONTH_FACTOR_KEYS = ["base_mt", "factor"]
_PEER_GROUP_KEYS = [*_MONTH_FACTOR_KEYS, "sec_krx"]
# A regressor is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def with_z_scores(factors: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot the factors and add ``n_peers`` and ``z_score`` within each month and sector."""
    values = materialize(
        unpivot_factors(factors.fillna("", ["sec_krx"]), "sec_krx", *extra_cols)
    )
    peer_stats = values.groupBy(*_PEER_GROUP_KEYS).agg(
        expr("count(*) AS n_peers"),
        expr("avg(value) AS mean"),
        expr("IF(min(value) < max(value), stddev_samp(value), NULL) AS spread"),
    )
    return lookup_join(values, peer_stats, _PEER_GROUP_KEYS, "sym_cd").selectExpr(
        *values.columns, "n_peers", "try_divide(value - mean, spread) AS z_score"
    )


def compute_sector_scores(factors: DataFrame) -> DataFrame:
    """Compute each factor value's z-score and percentile rank within its month and sector."""
    scored = with_z_scores(factors).selectExpr("*", _RANKED_VALUE)
    return with_count_below(
        scored, _PEER_GROUP_KEYS, "ranked_value", "sym_cd", "n_below"
    ).selectExpr(
        "base_mt",
        "sym_cd",
        "factor",
        "n_peers",
        "z_score",
        "n_below / greatest(n_peers - 1, 1) AS pct_rank",
    )


def compute_quantile_returns(
    factors: DataFrame, monthly: DataFrame, n_quantiles: int = 5
) -> DataFrame:
    """Bucket each month's symbols into quantiles by factor and compute each quantile's returns."""
    values = materialize(
        unpivot_factors(
            with_holding_return(factors, monthly), "mkt_cap", "held_ret"
        ).selectExpr("*", _RANKED_VALUE)
    )
    # One row per month and factor, so small enough to broadcast.
    group_sizes = values.groupBy(*_MONTH_FACTOR_KEYS).agg(expr("count(*) AS n_values"))
    return (
        with_row_number(values, _MONTH_FACTOR_KEYS, ["ranked_value", "sym_cd"], "place")
        .join(broadcast(group_sizes), _MONTH_FACTOR_KEYS)
        .selectExpr(
            "*", f"int(1 + {n_quantiles} * (place - 1) div n_values) AS quintile"
        )
        .groupBy(*_MONTH_FACTOR_KEYS, "quintile")
        .agg(
            expr("count(*) AS n_symbols"),
            expr(EQUAL_WEIGHTED_RETURN),
            expr(CAP_WEIGHTED_RETURN),
        )
    )


def compute_trimmed_bounds(factors: DataFrame, n_deviations: float = 3.0) -> DataFrame:
    """Return bounds and summary statistics per month and factor after iterative sigma clipping.

    The retained values always form an interval, so each iteration is a single aggregation and
    passes only one summary row per month and factor to the next. A group has converged once its
    minimum and maximum are within ``n_deviations`` standard deviations of its mean. Whenever most
    scanned values are converged or dropped, the rest are materialized for later iterations.
    """
    spark = factors.sparkSession
    threshold = f"{literal(float(n_deviations))} * kept_sd"
    values = materialize(unpivot_factors(factors).drop("sym_cd"))
    inliers = values.selectExpr("*", "bigint(NULL) AS n_values", "0 AS n_rounds")
    iteration_stats = [_collect_trim_stats(inliers, threshold)]
    n_scanned = sum(iteration_stats[0]["n_kept"].to_pylist())
    while unconverged := iteration_stats[-1].filter(iteration_stats[-1]["drops_more"]):
        bounds = broadcast(spark.createDataFrame(unconverged))
        if (n_remaining := sum(unconverged["n_kept"].to_pylist())) < n_scanned / 3:
            values = materialize(values.join(bounds, _MONTH_FACTOR_KEYS, "left_semi"))
            n_scanned = n_remaining
        inliers = (
            values.join(bounds, _MONTH_FACTOR_KEYS)
            .filter(
                f"value BETWEEN kept_min AND kept_max AND abs(value - kept_mean) <= {threshold}"
            )
            .selectExpr(*values.columns, "n_values", "n_rounds + 1 AS n_rounds")
        )
        iteration_stats.append(_collect_trim_stats(inliers, threshold))
    summaries = spark.createDataFrame(
        pa.concat_tables(iteration_stats, promote_options="default")
    )
    return summaries.filter("NOT drops_more").drop("drops_more")


def fit_factor_regressions(
    factors: DataFrame, monthly: DataFrame, min_symbols: int = 30
) -> DataFrame:
    """Fit an OLS regression of symbol returns on factors for each month, with one row per term.

    A single aggregation reduces each month to its means and covariances. The normal equations are
    then solved with column expressions on that row. Estimates are null when there are too few
    symbols, the factors are collinear or the returns are constant.
    """
    columns = [*FACTORS, "held_ret"]
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    indices = range(len(columns))
    target = len(FACTORS)
    moments = (
        with_holding_return(factors, monthly)
        .selectExpr(
            "base_mt",
            *(f"IF({all_not_null}, {x}, NULL) AS x{i}" for i, x in enumerate(columns)),
        )
        .groupBy("base_mt")
        .agg(
            expr("count(x0) AS n_symbols"),
            *(expr(f"avg(x{i}) AS mean{i}") for i in indices),
            *(expr(f"{variance(f'x{i}')} AS cov{i}_{i}") for i in indices),
            *(
                expr(f"covar_pop(x{i}, x{j}) AS cov{i}_{j}")
                for i, j in combinations(indices, 2)
            ),
        )
    )
    slopes = [f"a{i}_{target}" for i in range(target)]
    intercept = f"mean{target} - " + " - ".join(
        f"{b} * mean{i}" for i, b in enumerate(slopes)
    )
    terms = ", ".join(
        f"'{t}', {b}" for t, b in zip(["intercept", *FACTORS], [intercept, *slopes])
    )
    is_valid_fit = (
        f"independent AND n_symbols >= {min_symbols} AND cov{target}_{target} > 0"
    )
    return (
        _gauss_jordan_eliminate(moments, indices)
        .selectExpr("*", f"stack({len(columns)}, {terms}) AS (term, estimate)")
        .selectExpr(
            "base_mt",
            "term",
            "n_symbols",
            f"IF({is_valid_fit}, estimate, NULL) AS premium",
            f"IF({is_valid_fit}, 1 - a{target}_{target} / cov{target}_{target}, NULL) AS r_squared",
        )
    )


def _collect_trim_stats(inliers: DataFrame, threshold: str) -> pa.Table:
    """Collect stats per month and factor; ``drops_more`` flags any deviation above ``threshold``."""
    statistics = {
        "kept_min": "min",
        "kept_max": "max",
        "kept_mean": "avg",
        "kept_sd": "stddev",
    }
    return (
        inliers.groupBy(*_MONTH_FACTOR_KEYS, "n_values", "n_rounds")
        .agg(
            expr("count(*) AS n_kept"),
            *(
                expr(f"{agg_func}(value) AS {name}")
                for name, agg_func in statistics.items()
            ),
        )
        .selectExpr(
            *_MONTH_FACTOR_KEYS,
            "coalesce(n_values, n_kept) AS n_values",
            "n_kept",
            "n_rounds",
            *statistics,
            f"""kept_min < kept_max
                AND greatest(kept_max - kept_mean, kept_mean - kept_min) > {threshold} AS drops_more""",
        )
        .toArrow()
    )


def _gauss_jordan_eliminate(moments: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Apply Gauss-Jordan elimination to the covariance matrix for all variables except the last.

    Afterwards, the last column ``a<i>_<last>`` holds the slopes and, in its last row, the
    residual variance. ``independent`` is false if any pivot is numerically zero.
    """
    reduced = moments.selectExpr(
        "*",
        "true AS independent",
        *(f"cov{min(i, j)}_{max(i, j)} AS a{i}_{j}" for i in indices for j in indices),
    )
    for p in indices[:-1]:
        entry_exprs = []
        for j in indices[p + 1 :]:
            ratio = f"try_divide(a{p}_{j}, a{p}_{p})"
            entry_exprs.append(f"{ratio} AS a{p}_{j}")
            entry_exprs += [
                f"a{i}_{j} - a{i}_{p} * {ratio} AS a{i}_{j}" for i in indices if i != p
            ]
        pivot_check = f"independent AND a{p}_{p} > {_COLLINEARITY_TOLERANCE} * cov{p}_{p} AS independent"
        reduced = reduced.selectExpr(*moments.columns, pivot_check, *entry_exprs)
    return reduced
