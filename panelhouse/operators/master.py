"""Build the security master: listed symbols, index membership and eligibility for each date.

All dates are processed in a single query plan. The listing, index and fund pages are decoded
in one scan into one row per record, and the lists are combined by aggregation instead of joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.functions.dates import application_month
from panelhouse.functions.sql import is_in, literal, join_column_names
from panelhouse.functions.symbols import (
    harmonise_sector,
    is_eligible,
    lookup_sector,
    parse_amount,
    strip_separators,
)
from panelhouse.operators.responses import (
    EXCHANGE_PAGE_KEY,
    LOOKUP_PAGE_KEY,
    standing_pages,
    with_records,
)
from panelhouse.rules import MarketRules

# The exchange's record fields: code, short name, full name, market, sector and market cap.
RECORD_FIELDS = (
    "ISU_SRT_CD",
    "ISU_ABBRV",
    "ISU_NM",
    "MKT_TP_NM",
    "IDX_IND_NM",
    "MKTCAP",
)

IndexLists = Mapping[str, str]
"""Flag column -> ``list_id`` of the index's member list."""

_SYMBOL_KEY = ["base_dt", "sym_cd"]
_SYMBOL_NAME_KEY = [*_SYMBOL_KEY, "sym_nm"]
_ACCEPTED = "feed = 'listing' AND reason IS NULL"
# Field order matters for deduplication: max() picks the latest response, then earliest position.
_LISTING = "struct(resp_id, -pos AS earliness, sym_nm, mkt_cd, raw_sector, mkt_cap)"


def flag_columns(rules: MarketRules) -> list[str]:
    """Return the membership flag column names: one per tracked index, then the fund flag."""
    return [*rules.tracked_indices, "inv_com"]


def find_index_lists(lookups: DataFrame, rules: MarketRules) -> IndexLists:
    """Look up each tracked index by name in the index directory, using the first match.

    An index missing from the directory is omitted and therefore has no members.
    """
    directory = with_records(
        lookups.filter("feed = 'index_directory' AND list_id IS NULL"),
        ["full_code", "short_code", "codeName"],
    )
    list_ids = dict(
        standing_pages(directory, LOOKUP_PAGE_KEY)
        .selectExpr("posexplode(records) AS (pos, entry)")
        .filter(is_in("entry.codeName", rules.tracked_indices.values()))
        .groupBy("entry.codeName")
        .agg(expr("min_by(concat(entry.full_code, '/', entry.short_code), pos)"))
        .collect()
    )
    return {
        flag: list_ids[name]
        for flag, name in rules.tracked_indices.items()
        if list_ids.get(name)
    }


def filter_master_responses(
    responses: DataFrame, rules: MarketRules, indices: IndexLists
) -> DataFrame:
    """Filter responses to the lists used to build the security master."""
    return responses.filter(f"""trade_dt IS NOT NULL AND (
                feed = 'listing' AND {is_in("list_id", rules.markets)}
                OR feed = 'funds' AND {is_in("list_id", rules.fund_lists)}
                OR feed = 'index_members' AND {is_in("list_id", indices.values())})""")


def get_exchange_pages(
    decoded: DataFrame, rules: MarketRules, indices: IndexLists
) -> DataFrame:
    """Return the current pages of the master's lists from responses decoded with ``RECORD_FIELDS``."""
    return standing_pages(
        filter_master_responses(decoded, rules, indices), EXCHANGE_PAGE_KEY
    )


def explode_page_records(
    pages: DataFrame, rules: MarketRules, indices: IndexLists
) -> DataFrame:
    """Explode pages into one row per record, with a flag identifying the source list.

    Commas are stripped from listing records only. ``reason`` explains why one is rejected.
    """
    records = pages.selectExpr(
        *EXCHANGE_PAGE_KEY, "resp_id", "posexplode(records) AS (pos, record)"
    )
    return records.selectExpr(
        "trade_dt AS base_dt",
        "feed",
        "resp_id",
        "pos",
        "record",
        f"""IF(feed = 'listing', {strip_separators("record.ISU_SRT_CD")}, record.ISU_SRT_CD)
            AS sym_cd""",
        f"""CASE feed WHEN 'listing' THEN {strip_separators("record.ISU_ABBRV")}
                      WHEN 'funds' THEN record.ISU_NM
                      ELSE record.ISU_ABBRV END AS sym_nm""",
        f"{strip_separators('record.MKT_TP_NM')} AS mkt_cd",
        "record.IDX_IND_NM AS raw_sector",
        f"{parse_amount('record.MKTCAP')} AS mkt_cap",
        *(
            f"feed = 'index_members' AND list_id <=> {literal(indices.get(flag))} AS {flag}"
            for flag in rules.tracked_indices
        ),
        "feed = 'funds' AS inv_com",
    ).selectExpr(
        "*",
        """CASE WHEN feed != 'listing' THEN NULL
                WHEN coalesce(sym_cd, '') = '' THEN 'no_code'
                WHEN coalesce(sym_nm, '') = '' THEN 'no_name'
                WHEN mkt_cap IS NULL THEN 'bad_market_cap' END AS reason""",
    )


def build_sector_listing(records: DataFrame, rules: MarketRules) -> DataFrame:
    """Return the name, market, harmonised sector and market cap per date and listed symbol."""
    return (
        records.filter(_ACCEPTED)
        .groupBy(*_SYMBOL_KEY)
        .agg(expr(f"max({_LISTING}) AS listing"))
        .selectExpr(*_SYMBOL_KEY, *_listing_columns(rules))
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the listing records that failed validation, with the rejection reason."""
    return records.filter("reason IS NOT NULL").selectExpr(
        "base_dt", "resp_id", "pos", "reason", "to_json(record) AS record"
    )


def sector_labels(records: DataFrame, rules: MarketRules) -> DataFrame:
    """Return each raw sector label with its harmonised value, mapping status and record count."""
    return (
        records.filter("feed = 'listing' AND raw_sector IS NOT NULL")
        .groupBy("raw_sector")
        .agg(expr("count(*) AS n_records"))
        .selectExpr(
            "raw_sector",
            f"{harmonise_sector('raw_sector', rules)} AS sec_krx",
            f"{lookup_sector('raw_sector', rules)} IS NOT NULL AS mapped",
            "n_records",
        )
    )


def join_membership_lists(records: DataFrame, flags: list[str]) -> DataFrame:
    """Combine the lists for ``flags``, equivalent to a full outer join on date, code and name."""
    return (
        records.filter(
            f"({' OR '.join(flags)}) AND sym_cd IS NOT NULL AND sym_nm IS NOT NULL"
        )
        .groupBy(*_SYMBOL_NAME_KEY)
        .agg(*(expr(f"max({flag}) AS {flag}") for flag in flags))
    )


def find_blocking_pages(pages: DataFrame) -> DataFrame:
    """Return the listing and fund pages that have no well-formed response.

    Their dates are excluded from the master: a missing listing page would look like
    delistings, and a missing fund page would make funds eligible.
    """
    # Use a single predicate to prevent partial pushdown below the page shuffle. The shuffle
    # then matches the master's, so Spark reuses it and decodes the bodies only once.
    return pages.filter(
        "IF(records IS NULL, feed, NULL) IN ('listing', 'funds')"
    ).selectExpr(*EXCHANGE_PAGE_KEY, "resp_id AS last_resp_id")


def security_master(
    pages: DataFrame, rules: MarketRules, indices: IndexLists
) -> DataFrame:
    """Return one row per date and listed symbol, with its flags and eligibility (``sym_obj``)."""
    flag_exprs = [
        (
            f"named.{flag}"
            if rules.match_names
            else f"list_names.{flag} IS NOT NULL AS {flag}"
        )
        for flag in flag_columns(rules)
    ]
    return (
        _match_listing(pages, rules, indices)
        .selectExpr(
            f"{application_month('base_dt')} AS base_mt",
            *_SYMBOL_KEY,
            *_listing_columns(rules),
            *flag_exprs,
        )
        .selectExpr("*", f"{is_eligible(rules)} AS sym_obj")
    )


def find_name_mismatches(
    pages: DataFrame, rules: MarketRules, indices: IndexLists
) -> DataFrame:
    """Return the membership flags whose list matches the listing on symbol code but not name."""
    flags = flag_columns(rules)
    stack_args = ", ".join(
        f"'{flag}', named.{flag}, list_names.{flag}" for flag in flags
    )
    return (
        _match_listing(pages, rules, indices)
        .selectExpr(
            "*",
            "listing.sym_nm",
            f"stack({len(flags)}, {stack_args}) AS (flag, matched, other_nm)",
        )
        .filter("NOT matched AND other_nm IS NOT NULL")
        .selectExpr(
            *_SYMBOL_KEY,
            "flag",
            "sym_nm",
            "other_nm",
            f"{is_eligible(rules, 'named.inv_com')} AS sym_obj",
            f"{is_eligible(rules, 'list_names.inv_com IS NOT NULL')} AS sym_obj_by_code",
        )
    )


def _match_listing(
    pages: DataFrame, rules: MarketRules, indices: IndexLists
) -> DataFrame:
    """Return one row per unblocked date and listed symbol, with its ``listing`` record, the
    flags matched by name (``named``) and its minimum name in each list (``list_names``).
    """
    flags = flag_columns(rules)
    name_variants = (
        explode_page_records(pages, rules, indices)
        .groupBy(*_SYMBOL_NAME_KEY)
        .agg(
            expr(f"max({_LISTING}) FILTER (WHERE {_ACCEPTED}) AS listing"),
            *(expr(f"max({flag}) AS {flag}") for flag in flags),
        )
    )
    list_names = ", ".join(
        f"min(sym_nm) FILTER (WHERE {flag}) AS {flag}" for flag in flags
    )
    symbols = name_variants.groupBy(*_SYMBOL_KEY).agg(
        expr("max(listing) AS listing"),
        expr(f"max_by(struct({join_column_names(flags)}), listing) AS named"),
        expr(f"struct({list_names}) AS list_names"),
    )
    # Small enough to broadcast: at most one row per ingested date.
    blocked_dates = (
        find_blocking_pages(pages).selectExpr("trade_dt AS base_dt").distinct()
    )
    return symbols.filter("listing IS NOT NULL").join(
        broadcast(blocked_dates), "base_dt", "left_anti"
    )


def _listing_columns(rules: MarketRules) -> list[str]:
    sector = harmonise_sector("listing.raw_sector", rules)
    return [
        "listing.sym_nm",
        "listing.mkt_cd",
        f"{sector} AS sec_krx",
        "listing.mkt_cap",
    ]
