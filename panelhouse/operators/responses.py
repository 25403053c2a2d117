"""Decode raw responses and deduplicate them to one response per page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.functions.payloads import decode_records, record_fields
from panelhouse.operators.skew import lookup_join
from panelhouse.runtime import materialize

EXCHANGE_PAGE_KEY = ["feed", "list_id", "trade_dt", "page_no"]
LOOKUP_PAGE_KEY = ["feed", "list_id"]


def with_records(
    responses: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add the decoded body as ``records``, which is null if and only if the body is malformed."""
    return responses.selectExpr("*", f"{decode_records('body', fields)} AS records")


def decode_once(responses: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Decode and materialize responses for reuse, retaining ``body`` only if it is malformed."""
    decoded = with_records(responses, fields)
    return materialize(
        decoded.withColumn("body", expr("IF(records IS NULL, body, NULL)"))
    )


def standing_pages(decoded: DataFrame, page: Sequence[str]) -> DataFrame:
    """Deduplicate responses to one row per page, with ``resp_id``, ``fetched_at`` and ``records``.

    The latest well-formed response is kept; ``records`` is null if the page has none.
    Running this incrementally on its own output plus newer responses matches a full recompute.
    """
    latest_valid = """max_by(struct(resp_id, fetched_at, records),
                     struct(records IS NOT NULL, fetched_at, resp_id)) AS best"""
    return decoded.groupBy(*page).agg(expr(latest_valid)).selectExpr(*page, "best.*")


def explode_payload_fields(decoded: DataFrame) -> DataFrame:
    """Explode well-formed responses from any feed into one row per record field."""
    records = decoded.selectExpr(
        "resp_id", "feed", "posexplode_outer(records) AS (pos, record)"
    )
    fields = f"inline({record_fields('record')}) AS (field_name, field_value)"
    return records.selectExpr("resp_id", "feed", "pos", fields)


def get_malformed_responses(decoded: DataFrame) -> DataFrame:
    """Return the distinct raw responses whose body could not be decoded."""
    return decoded.filter("records IS NULL").drop("records").distinct()


def response_statuses(decoded: DataFrame) -> DataFrame:
    """Return each exchange response's page key, ``n_records``, ``n_copies`` and ``status``.

    Well-formed responses are 'current' or 'superseded'. Malformed ones are 'recovered' if
    their page also has a well-formed response, otherwise 'lost'. Bodies are never shuffled.
    """
    metadata_cols = [*EXCHANGE_PAGE_KEY, "resp_id", "fetched_at"]
    fetches = materialize(
        decoded.selectExpr(*metadata_cols, "array_size(records) AS n_records")
        .groupBy(*metadata_cols, "n_records")
        .agg(expr("count(*) AS n_copies"))
    )
    current_ids = (
        fetches.filter("n_records IS NOT NULL")
        .groupBy(*EXCHANGE_PAGE_KEY)
        .agg(expr("max_by(resp_id, struct(fetched_at, resp_id)) AS current_id"))
    )
    return lookup_join(
        fetches, current_ids, EXCHANGE_PAGE_KEY, "resp_id", "left"
    ).selectExpr(
        *metadata_cols,
        """CASE WHEN resp_id = current_id THEN 'current'
                WHEN n_records IS NOT NULL THEN 'superseded'
                WHEN current_id IS NOT NULL THEN 'recovered'
                ELSE 'lost' END AS status""",
        "n_records",
        "n_copies",
    )


def pages_to_refetch(statuses: DataFrame) -> DataFrame:
    """Return pages with no well-formed response, with their attempt count and last attempt time."""
    return (
        statuses.filter("status = 'lost'")
        .groupBy(*EXCHANGE_PAGE_KEY)
        .agg(expr("count(*) AS n_attempts"), expr("max(fetched_at) AS last_attempt"))
    )
