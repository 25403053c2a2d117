"""Market-specific configuration for the jobs. The defaults describe Korean equities."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from panelhouse.periods import DateSpan, year_span

# Harmonised sector -> the exchange labels mapped to it. The middle dot is U+00B7.
SECTOR_LABELS = {
    "음식료품": ("음식료·담배",),
    "섬유의복": ("섬유·의류",),
    "종이목재": ("종이·목재", "출판·매체복제"),
    "의약품": ("제약",),
    "비금속광물": ("비금속",),
    "철강금속": ("금속",),
    "기계": ("기계·장비",),
    "전기전자": ("일반전기전자", "통신장비", "정보기기", "반도체", "IT부품"),
    "의료정밀": ("의료·정밀기기",),
    "운수장비": ("운송장비·부품",),
    "기타제조업": ("기타제조",),
    "전기가스업": ("전기·가스·수도",),
    "건설업": ("건설",),
    "유통업": ("유통",),
    "서비스업": (
        "숙박·음식",
        "기타서비스",
        "오락·문화",
        "방송서비스",
        "인터넷",
        "디지털컨텐츠",
        "소프트웨어",
        "컴퓨터서비스",
    ),
    "운수창고업": ("운송",),
    "기타금융": ("금융",),
    "통신업": ("통신서비스",),
}

# Flag column of the security master -> the index's name in the exchange's directory.
TRACKED_INDICES = {"ksp_200": "코스피 200", "ksq_bc": "코스닥 우량기업부"}


@dataclass(frozen=True)
class Release:
    """The financial reports due in a given calendar month.

    Quarters are offsets from Q1 of the application month's year: 0 is Q1, 1 is Q2,
    and -1 is Q4 of the previous year.
    """

    latest_confirmed: int
    confirmed: int | None = None
    provisional: int | None = None
    annual_due: bool = False
    rebuilds_last_year: bool = False

    @property
    def lookback(self) -> int:
        """First quarter of history needed to recompute the recent quarters."""
        return (self.latest_confirmed // 4 - 1) * 4

    @property
    def rewrite_from(self) -> int:
        """Earliest quarter whose figures this month's reports can change."""
        return self.provisional if self.confirmed is None else self.confirmed


# Calendar month -> the reports that companies have filed by the start of that month.
RELEASES = {
    1: Release(latest_confirmed=-2, confirmed=-2),
    2: Release(latest_confirmed=-2, provisional=-1, rebuilds_last_year=True),
    3: Release(latest_confirmed=-2, provisional=-1, rebuilds_last_year=True),
    4: Release(latest_confirmed=-2, provisional=-1, rebuilds_last_year=True),
    5: Release(
        latest_confirmed=-1,
        confirmed=-1,
        provisional=0,
        annual_due=True,
        rebuilds_last_year=True,
    ),
    6: Release(latest_confirmed=-1, provisional=0),
    7: Release(latest_confirmed=0, confirmed=0),
    8: Release(latest_confirmed=0, provisional=1),
    9: Release(latest_confirmed=0, provisional=1),
    10: Release(latest_confirmed=1, confirmed=1),
    11: Release(latest_confirmed=1, provisional=2),
    12: Release(latest_confirmed=1, provisional=2),
}


@dataclass(frozen=True)
class MarketRules:
    """Calendar span, exchange lists, eligibility tokens and reporting schedule of a market."""

    first_year: int = 2000
    # Set this only for a study with a fixed end date: later dates fall outside the calendar.
    last_year: int | None = None
    # The exchange's holiday lists are wrong before this year; those years are maintained manually.
    first_published_year: int = 2009

    markets: tuple[str, ...] = ("STK", "KSQ")
    # The exchange's lists of mutual, ship and infrastructure funds.
    fund_lists: tuple[str, ...] = ("12014", "12015", "12016")
    tracked_indices: Mapping[str, str] = field(default_factory=TRACKED_INDICES.copy)
    sector_labels: Mapping[str, tuple[str, ...]] = field(
        default_factory=SECTOR_LABELS.copy
    )
    # If False, index and fund lists are joined to the listing on code only.
    match_names: bool = True

    common_share_suffix: str = "0"
    foreign_prefix: str = "9"
    spac_token: str = "스팩"

    # Vendor codes of KOSPI, KOSPI 200 and KOSDAQ, whose returns are stored with stock returns.
    stored_indices: tuple[str, ...] = ("I.001", "I.101", "I.201")
    market_index: str = "I.001"
    large_cap_index: str = "I.101"

    releases: Mapping[int, Release] = field(default_factory=RELEASES.copy)
    # Maximum delay between a delivery's arrival timestamp and its appearance in the landing zone.
    landing_delay: timedelta = timedelta(days=1)

    def calendar_span(self) -> DateSpan:
        """Return the calendar's date range, through next year unless ``last_year`` is set."""
        return year_span(self.first_year, self.last_year or date.today().year + 1)
