"""Vendor feed definitions: the schema, frequency and target table of each feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from panelhouse.functions.symbols import INDEX_CODE, STOCK_CODE, STOCK_PREFIX

PANEL_KEY = ["sym_cd", "base_dt"]
ARRIVAL_ORDER = ["recv_ts", "delivery_id"]

_DELIVERY_METADATA_COLUMNS = {
    "delivery_id": "bigint",
    "vendor_cd": "string",
    "base_dt": "date",
    "recv_ts": "timestamp_ntz",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A vendor table in the landing zone.

    ``base`` measures are always stored and ``extra`` ones can be added later; both map column
    names to data types. ``freq`` is the calendar frequency of the rows.
    """

    source: str
    table: str
    freq: str
    base: Mapping[str, str]
    extra: Mapping[str, str] = field(default_factory=dict)
    landed_as: Mapping[str, str] = field(default_factory=dict)
    code_prefix: str = STOCK_PREFIX
    code_pattern: str = STOCK_CODE
    withdrawable: bool = False

    @property
    def measures(self) -> dict[str, str]:
        """Data type of each measure, keyed by stored column name."""
        return {**self.base, **self.extra}

    @property
    def schema(self) -> dict[str, str]:
        """Data type of each column in the source table."""
        source_types = {
            self.landed_as.get(name, name): dtype
            for name, dtype in self.measures.items()
        }
        return {
            **_DELIVERY_METADATA_COLUMNS,
            **source_types,
            **({"withdrawn": "boolean"} if self.withdrawable else {}),
        }


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


DAILY = Feed(
    source="vendor_daily",
    table="daily",
    freq="D",
    base=_bigint_columns("close_px", "volume", "trd_amt", "shares_out"),
    extra={"foreign_pct": "double", "short_volume": "bigint"},
)
RETURNS = Feed(
    source="vendor_returns",
    table="returns",
    freq="D",
    base={"ret": "double"},
    landed_as={"ret": "ret_stk"},
)
INDEX_RETURNS = Feed(
    source="index_returns",
    table="returns",
    freq="D",
    base={"ret": "double"},
    landed_as={"ret": "ret_idx"},
    code_prefix="",
    code_pattern=INDEX_CODE,
)
QUARTERLY = Feed(
    source="vendor_quarterly",
    table="quarterly",
    freq="Q",
    base=_bigint_columns("revenue", "op_profit", "net_income", "equity", "assets"),
    extra=_bigint_columns("op_cash_flow"),
)
PROVISIONAL = Feed(
    source="vendor_provisional",
    table="quarterly_prv",
    freq="Q",
    base=_bigint_columns("revenue", "op_profit", "net_income"),
    withdrawable=True,
)
ANNUAL = Feed(
    source="vendor_annual",
    table="annual",
    freq="Y",
    base=_bigint_columns("revenue", "op_profit", "net_income", "equity", "assets"),
    extra=_bigint_columns("op_cash_flow", "dividends"),
)
MONTH_END = Feed(
    source="vendor_month_end",
    table="month_end",
    freq="M",
    base={"industry_cd": "string", "float_pct": "double", "on_watch": "boolean"},
    extra={"analyst_cnt": "int", "target_px": "bigint", "remark": "string"},
)

FEEDS = (DAILY, RETURNS, INDEX_RETURNS, QUARTERLY, PROVISIONAL, ANNUAL, MONTH_END)
PANEL_FEEDS = (DAILY, QUARTERLY, PROVISIONAL, ANNUAL, RETURNS)
REPORT_FEEDS = (QUARTERLY, PROVISIONAL)
STOCK_FEEDS = (*PANEL_FEEDS, MONTH_END)
