"""Predict near-term delisting risk for investable symbols."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.dates import month_no
from panelhouse.functions.sql import literal
from panelhouse.operators.ordering import OrderedScan
from panelhouse.runtime import materialize


def _clip_expr(expr: str, low: float, high: float) -> str:
    return f"greatest({low}D, least({high}D, coalesce({expr}, 0)))"


# Distress indicators known as of the snapshot date. Clipping limits the influence of outliers.
FEATURES = {
    "size": "coalesce(log_cap, 0)",
    "earnings_yield": _clip_expr("earnings_yield", -0.3, 0.3),
    "makes_a_loss": "double(coalesce(earnings_yield < 0, false))",
    "book_to_price": _clip_expr("book_to_price", -1.0, 5.0),
    "last_return": _clip_expr("ret_1m", -0.5, 0.5),
    "traded_value": "ln(1 + greatest(coalesce(avg_trd_amt, 0), 0))",
    "on_watch": "double(on_watch <=> true)",
}


def build_delisting_dataset(
    snapshots: DataFrame, factors: DataFrame, month_end: DataFrame, horizon: int = 3
) -> DataFrame:
    """Add the point-in-time ``on_watch`` flag and the ``left_listing`` label to the factor rows.

    A symbol is labeled as delisted if it appears in no snapshot ``horizon`` or more months later.
    ``month_end`` contains the vendor deliveries; only those received by the snapshot date are used.
    """
    notices = month_end.groupBy("sym_cd", F.expr("date(recv_ts) AS day")).agg(
        F.expr("max(struct(base_dt, recv_ts, delivery_id, on_watch)) AS notice")
    )
    listings = snapshots.selectExpr(
        "sym_cd", "base_dt AS day", "base_mt", f"{month_no('base_dt')} AS month_no"
    )
    # Window partitions stay small: each symbol has at most two rows per day.
    timeline = listings.unionByName(notices, allowMissingColumns=True).selectExpr(
        "base_mt",
        "sym_cd",
        "(max(notice) OVER (PARTITION BY sym_cd ORDER BY day)).on_watch AS on_watch",
        f"max(month_no) OVER (PARTITION BY sym_cd) < month_no + {horizon} AS left_listing",
    )
    return factors.join(timeline, ["base_mt", "sym_cd"])


def predict_delisting_risk(
    dataset: DataFrame, training: str, scoring: str
) -> DataFrame:
    """Fit a logistic regression on ``training`` rows and predict ``risk`` for ``scoring`` rows.

    ``training`` and ``scoring`` are SQL predicates. If the training set has only one class, the
    risk falls back to its Laplace-smoothed delisting rate.
    """
    dataset = materialize(
        dataset.selectExpr(
            "base_mt",
            "sym_cd",
            "left_listing",
            f"array({', '.join(FEATURES.values())}) AS signs",
        )
    )
    train_set = dataset.filter(training)
    n_samples, n_delisted = train_set.selectExpr(
        "count(*)", "count_if(left_listing)"
    ).first()
    risk_expr = literal((n_delisted + 1) / (n_samples + 2))
    if 0 < n_delisted < n_samples:
        model = LogisticRegression(regParam=0.002, maxIter=50, tol=1e-4).fit(
            train_set.select(
                array_to_vector("signs").alias("features"),
                F.expr("double(left_listing) AS label"),
            )
        )
        terms = (
            f"{literal(float(coef))} * signs[{i}]"
            for i, coef in enumerate(model.coefficients)
        )
        risk_expr = (
            f"1 / (1 + exp(-({literal(model.intercept)} + {' + '.join(terms)})))"
        )
    return dataset.filter(scoring).selectExpr(
        "base_mt", "sym_cd", "left_listing", f"{risk_expr} AS risk"
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, counting ties as half. The AUC is null for a single class."""
    label_counts = predictions.groupBy(F.expr("'roc' AS curve"), "risk").agg(
        F.expr("count_if(left_listing) AS n_left"),
        F.expr("count_if(NOT left_listing) AS n_stayed"),
    )
    curve = OrderedScan(["curve"], ["risk"], sums={"stayed_up_to": "n_stayed"}).sliced(
        label_counts
    )
    concordant_pairs = "sum(n_left * (stayed_up_to - n_stayed / 2))"
    return curve.selectExpr(
        "coalesce(sum(n_left + n_stayed), 0) AS n_cases",
        "coalesce(sum(n_left), 0) AS n_left",
        f"try_divide({concordant_pairs}, double(sum(n_left)) * sum(n_stayed)) AS area_under_roc",
    )
