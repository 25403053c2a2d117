"""Tests for point-in-time fundamentals and price/return reconciliation on hand-computed cases."""

from __future__ import annotations

from panelhouse.queries.fundamentals import point_in_time_fundamentals
from panelhouse.queries.quality import price_return_reconciliation
from tests.building import make_delivery, listed, response, write_landing
from tests.comparing import collect_sorted_rows

Q4, Q1 = "2020-12-31", "2021-03-31"


def test_snapshot_reflects_withdrawals_and_restatements_only_after_arrival(
    spark, tmp_path
):
    month_ends = [
        "2021-02-26",
        Q1,
        "2021-04-30",
        "2021-05-31",
        "2021-06-30",
        "2021-07-30",
    ]
    listings = [listed("000010", "Alpha")]
    landing = write_landing(
        tmp_path,
        exchange_responses=[
            response("listing", "STK", listings, month_end) for month_end in month_ends
        ],
        vendor_provisional=[
            make_delivery("A000010", Q1, "2021-04-30T23:59", net_income=20),
            make_delivery("A000010", Q1, "2021-05-01", withdrawn=True),
            make_delivery("A000010", Q1, "2021-06-20", net_income=99),
        ],
        vendor_quarterly=[
            make_delivery("A000010", Q4, "2021-03-10", net_income=10, equity=100),
            make_delivery("A000010", Q1, "2021-06-10", net_income=30, equity=300),
            make_delivery("A000010", Q1, "2021-07-01", net_income=None, equity=400),
        ],
    )
    fundamentals_df = point_in_time_fundamentals(spark, landing)
    assert collect_sorted_rows(
        fundamentals_df, "base_mt", "string(report_dt)", "basis", "net_income", "equity"
    ) == [
        ("2021-03", None, None, None, None),
        ("2021-04", Q4, "confirmed", 10, 100),
        ("2021-05", Q1, "provisional", 20, 100),
        ("2021-06", Q4, "confirmed", 10, 100),
        ("2021-07", Q1, "confirmed", 30, 300),
        ("2021-08", Q1, "confirmed", None, 400),
    ]


def test_reconciles_returns_with_prices_across_splits_but_not_gaps(spark, tmp_path):
    # Day of March 2021, closing price, shares outstanding and vendor-reported return.
    daily_values = [
        (1, 100, 10, 0.3),
        (2, 110, 10, 0.1),
        (3, 55, 20, 0.0),
        (4, 66, 20, 0.1),
        (8, 33, 20, 0.0),
        (9, 33, 20, -1.0),
    ]
    rows = [
        make_delivery(
            "A000010",
            f"2021-03-0{n}",
            Q1,
            close_px=price,
            shares_out=shares,
            ret_stk=ret,
        )
        for n, price, shares, ret in daily_values
    ]
    landing = write_landing(tmp_path, vendor_daily=rows, vendor_returns=rows)
    discrepancies_df = price_return_reconciliation(spark, landing)
    assert collect_sorted_rows(
        discrepancies_df, "day(base_dt)", "round(price_ret, 9)", "finding"
    ) == [
        (4, 0.2, "differs"),
        (9, 0.0, "write_off"),
    ]
