"""Tests that loads and column additions shuffle a feed once and pre-aggregate only on key skew."""

from __future__ import annotations

import re
from functools import partial
from unittest import mock

import pytest

from panelhouse import MarketData, load_store
from panelhouse.operators.dealing import current_by_bucket, current_by_file
from panelhouse.operators.deliveries import current_rows
from panelhouse.operators.skew import MAX_GROUP_ROWS_CONF, TASK_ROWS_CONF, get_row_limit
from panelhouse.plans.columns import add_panel_columns
from panelhouse.sources.buckets import BUCKETS, BucketSpec
from panelhouse.sources.feeds import DAILY, PROVISIONAL
from tests.building import day, make_delivery, listed, response, write_landing
from tests.comparing import assert_same_rows
from tests.watching import get_physical_plan

CODES = [f"0000{i}0" for i in range(10)]
DAYS = ["2024-01-31", "2024-02-29"]
N_DELIVERIES = 8
ROWS = [
    make_delivery(f"A{code}", d, f"{d}T1{n}:00", withdrawn=(n + code_index) % 3 == 0)
    | dict.fromkeys(("close_px", "short_volume", "revenue"), n * code_index or None)
    for code_index, code in enumerate(CODES)
    for d in DAYS
    for n in reversed(range(N_DELIVERIES))
]


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange", plan))


@pytest.fixture
def market(spark, tmp_path):
    listing_responses = [
        response("listing", "STK", [listed(c, c) for c in CODES], d, d) for d in DAYS
    ]
    feeds = {
        "exchange_responses": listing_responses,
        "vendor_daily": ROWS,
        "vendor_provisional": ROWS,
    }
    spark.conf.set(BUCKETS, "2")
    spark.conf.set(TASK_ROWS_CONF, "50")
    yield MarketData(spark, write_landing(tmp_path / "inbox", **feeds))
    spark.conf.unset(BUCKETS)
    spark.conf.unset(TASK_ROWS_CONF)


def test_load_and_add_columns_each_shuffle_deliveries_once(market, store):
    plans, original_write = [], BucketSpec.write

    def capture_plan_and_write(bucket_spec: BucketSpec, df, *args) -> None:
        if "close_px" in df.columns:
            plans.append(get_physical_plan(df, "simple"))
        original_write(bucket_spec, df, *args)

    with mock.patch.object(BucketSpec, "write", capture_plan_and_write):
        load_store(market, store, ("2024-02", "2024-03"), day("2024-03-02"))
        assert len(store["daily"].read().inputFiles()) == 2 * len(DAYS)
        widened_df = add_panel_columns(market, store, DAILY, ["short_volume"])
    assert list(map(shuffles, plans)) == [1, 1]
    assert_same_rows(widened_df, market.clean(DAILY, [*DAILY.base, "short_volume"]))


@pytest.mark.parametrize("n_buckets", [0, 2])
@pytest.mark.parametrize(
    "choose", [partial(current_by_file, n_months=2), current_by_bucket]
)
def test_skewed_key_is_pre_aggregated_before_repartitioning(
    market, choose, n_buckets, any_group_size
):
    usable_df = market.usable(PROVISIONAL)
    result_df = choose(usable_df, ["revenue"], n_buckets)
    if get_row_limit(result_df, MAX_GROUP_ROWS_CONF) < N_DELIVERIES:
        assert (
            "partial_max_by"
            in get_physical_plan(result_df, "simple").split("Exchange")[-1]
        )
    else:
        assert shuffles(get_physical_plan(result_df, "simple")) == 1
    assert_same_rows(result_df, current_rows(usable_df, ["revenue"]))
