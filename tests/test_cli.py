from __future__ import annotations

from unittest import mock

import pytest

from panelhouse import MarketData
from panelhouse.cli import main
from panelhouse.plans.exchange import get_latest_month
from tests.comparing import collect_sorted_rows


def test_cli_commands_run_end_to_end(spark, tiny_landing, store, capsys):
    def run_cli(*args: str, run_day: str = "2024-05-02") -> None:
        main(
            [
                *args,
                "--landing",
                tiny_landing,
                "--store",
                store.folder,
                "--run-day",
                run_day,
            ]
        )

    with pytest.raises(SystemExit, match="run the first load"):
        run_cli("update")
    run_cli("load", "2024-01", "2024-04", run_day="2024-04-02")
    run_cli("update")
    assert get_latest_month(store) == "2024-05"

    n_rows = store["returns"].read().count()
    run_cli("compact", "returns")
    assert len(store["returns"].live_paths()) == len(store["returns"].months())
    assert store["returns"].read().count() == n_rows

    main(["audit", "--store", store.folder, "--run-day", "2024-05-02"])
    n_members = store["month_end"].read(where="sym_obj").count()
    assert store.report("completeness").read().count() == 5 * n_members

    run_cli("calendar-changes", "2024-01-01")
    assert not store.report("calendar_changes").read().isEmpty()
    run_cli("status")
    assert "2024-04-30" in capsys.readouterr().out

    run_cli("propagate")
    run_cli("derive")
    run_cli("portfolio", "--month", "2024-05")
    portfolio = store.derived("model_portfolio", "base_mt")
    assert set(collect_sorted_rows(portfolio.read("base_mt"))) == {("2024-05",)}

    run_cli(
        "extract",
        "2024-02",
        "2024-02",
        "annual",
        "--symbols",
        "07H3Q0",
        "--lookback",
        "1",
    )
    extracted_df = store.panel("extracts", "annual").read()
    assert collect_sorted_rows(extracted_df, "sym_cd", "year(base_dt)") == [
        ("07H3Q0", 2022),
        ("07H3Q0", 2023),
    ]

    with mock.patch.object(
        MarketData, "snapshots", side_effect=AssertionError("decoded again")
    ):
        run_cli("extract", "2024-02", "2024-03", "daily")
    symbols = set(collect_sorted_rows(store.panel("extracts", "daily").read("sym_cd")))
    assert symbols and symbols <= set(
        collect_sorted_rows(store.universe(("2024-02", "2024-03")))
    )
