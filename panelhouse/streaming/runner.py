"""Start streaming queries and access their output and state tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.plans.market import MarketData
from panelhouse.plans.store import ResearchStore
from panelhouse.sources.tables import Table
from panelhouse.streaming.live import LiveTable

BatchHandler = Callable[[DataFrame, int], None]

# Key columns for each live table. Tables under "state" hold state carried across batches.
LIVE_KEYS = {
    "daily": ("base_dt", "sym_cd"),
    "feed_hours": ("recv_dt", "hour_start"),
    "monthly_returns": ("month_dt", "sym_cd"),
    "price_return_pairs": ("base_dt", "sym_cd"),
    "quarterly_figures": ("base_dt", "sym_cd"),
    "security_master": ("base_dt", "sym_cd"),
    "symbols": ("shard", "sym_cd"),
    "state/daily_returns": ("month_dt", "base_dt", "sym_cd"),
    "state/pages": ("trade_dt", "feed", "list_id", "page_no"),
    "state/quarterly_reports": ("base_dt", "sym_cd"),
}


@dataclass(frozen=True)
class StreamContext:
    """Source, sink and trigger configuration for streaming queries.

    Without a trigger ``interval`` such as '1 minute', a query processes available data and stops.
    Checkpoints are stored alongside the tables, so a restarted query resumes where it left off.
    A partition is compacted once ``compact_every`` batches have appended to it.
    """

    market: MarketData
    store: ResearchStore
    files_per_batch: int = 1000
    interval: str | None = None
    compact_every: int = 50

    def read(self, source: str) -> DataFrame:
        """Read a landing source as a stream using its declared schema."""
        return self.market.landing.stream(
            source, {"maxFilesPerTrigger": str(self.files_per_batch)}
        )

    def table(self, name: str) -> LiveTable:
        """Return the live table ``name``, which must be listed in ``LIVE_KEYS``."""
        return LiveTable(
            self.store.spark, f"{self.store.folder}/live/{name}", LIVE_KEYS[name]
        )

    def log(self, name: str, time_column: str = "noted_on") -> Table:
        """Return the append-only log table ``name``."""
        return Table(self.store.spark, f"{self.store.folder}/live/{name}", time_column)

    def calendar(self) -> TradingCalendar:
        """Return the calendar, reloaded daily so running streams pick up new years and holidays."""
        return _load_calendar_for_day(self.market, date.today())

    def start(
        self,
        name: str,
        rows: DataFrame,
        batch_handler: BatchHandler,
        tables: Sequence[Table | LiveTable],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume query ``name``; ``batch_handler`` writes each batch to ``tables``."""

        def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(batch_df, batch_id)
            for table in tables:
                table.compact(max(self.compact_every, 2))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            rows.writeStream.foreachBatch(process_and_compact)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.store.folder}/live/progress/{name}")
            .trigger(**trigger)
            .start()
        )


@lru_cache(maxsize=8)
def _load_calendar_for_day(market: MarketData, _day: date) -> TradingCalendar:
    return MarketData(market.spark, market.landing.folder, market.rules).calendar
