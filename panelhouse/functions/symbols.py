"""SQL expressions for symbol codes, names, sectors and amounts."""

from __future__ import annotations

from panelhouse.functions.sql import literal, map_lookup, matches
from panelhouse.rules import MarketRules

# A vendor stock code is this prefix followed by the six-character exchange code.
STOCK_PREFIX = "A"
STOCK_CODE = "[0-9A-Z]{6}"
INDEX_CODE = r"I\.[0-9]{3}"


def to_vendor_code(sym_cd: str) -> str:
    """Convert an exchange stock code to the vendor's code."""
    return f"concat({literal(STOCK_PREFIX)}, {sym_cd})"


def strip_separators(text: str) -> str:
    """Remove commas from a string."""
    return f"replace({text}, ',', '')"


def parse_amount(text: str) -> str:
    """Parse an amount of 1 to 18 digits as bigint, ignoring commas; return null if invalid."""
    digits = strip_separators(text)
    return f"IF({matches(digits, '[0-9]{1,18}')}, try_cast({digits} AS BIGINT), NULL)"


def lookup_sector(label: str, rules: MarketRules) -> str:
    """Look up the harmonised sector for an exchange label, returning null if it is unmapped."""
    sector_by_label = {
        source: target
        for target, sources in rules.sector_labels.items()
        for source in sources
    }
    return map_lookup(label, sector_by_label)


def harmonise_sector(label: str, rules: MarketRules) -> str:
    """Map a label to its harmonised sector, falling back to the label, and remove commas."""
    return strip_separators(f"coalesce({lookup_sector(label, rules)}, {label})")


def eligibility_status(rules: MarketRules, is_fund: str = "inv_com") -> str:
    """Return the first portfolio exclusion reason for a security master row, or 'eligible'."""
    return f"""CASE
        WHEN NOT endswith(sym_cd, {literal(rules.common_share_suffix)}) THEN 'not_common'
        WHEN startswith(sym_cd, {literal(rules.foreign_prefix)}) THEN 'foreign'
        WHEN {is_fund} THEN 'fund'
        WHEN contains(sym_nm, {literal(rules.spac_token)}) THEN 'spac'
        ELSE 'eligible' END"""


def is_eligible(rules: MarketRules, is_fund: str = "inv_com") -> str:
    """Check whether a security master row is a domestic common share of an operating company."""
    return f"({eligibility_status(rules, is_fund)} = 'eligible')"
