"""Operators over listing responses (JSON arrays of activity summaries)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.json import (is_json_array, parse_variant, usable_response, variant_elements,
                                       variant_integer)
from pacekeeper.session import ensure_json_settings


def latest_usable_listing(listing: DataFrame) -> DataFrame:
    """Per ``(account_id, page)`` the newest response with HTTP 200 and a JSON array
    body; ties on ``fetched_at`` go to the larger body.  One aggregation, combined
    map-side, so repeated landings of a page collapse before the shuffle."""
    ensure_json_settings(listing.sparkSession)
    return (listing.where(usable_response(listing, "array"))
            .groupBy("account_id", "page")
            .agg(F.max(F.struct("fetched_at", "body")).alias("r"))
            .select("account_id", "page", "r.fetched_at", "r.body"))


def latest_listing_response(listing: DataFrame) -> DataFrame:
    """Per ``(account_id, page)`` the newest recorded response, usable or not; ties on
    ``fetched_at`` go to the larger status, then the larger body."""
    return (listing.groupBy("account_id", "page")
            .agg(F.max(F.struct("fetched_at", "status", "body", "per_page")).alias("r"))
            .select("account_id", "page", "r.fetched_at", "r.status", "r.body", "r.per_page"))


def explode_listing_ids(pages: DataFrame, n: int | None = 10, body: str = "body",
                        keys: tuple[str, ...] = ("account_id", "page")) -> DataFrame:
    """One row per element at 0-based ``pos < n`` of each listing body, in array order:
    ``keys..., pos, activity_id``.  ``activity_id`` is the element's ``id`` read as an
    exact 64-bit integer (no pass through a double), null when it is missing or not
    an integer.  Repeated ids keep their rows; an empty array gives none.  ``n=None``
    takes every element."""
    ensure_json_settings(pages.sparkSession)
    elements = variant_elements(parse_variant(F.col(body)))
    if n is not None:
        elements = F.slice(elements, 1, n)
    exploded = pages.select(*keys, F.posexplode(elements).alias("pos", "element"))
    return exploded.select(*keys, F.col("pos").cast("int").alias("pos"),
                           variant_integer(F.col("element"), "$.id").alias("activity_id"))


def extract_activity_ids(listing: DataFrame, n: int | None = 10) -> DataFrame:
    """Ordered activity ids from the first ``n`` summaries of each account's newest
    usable listing response per page: ``account_id, page, pos, activity_id``."""
    return explode_listing_ids(latest_usable_listing(listing), n)


def page_continues(status: str, body: str, per_page, kind: F.Column | None = None) -> F.Column:
    """Paging goes on after this response: HTTP 200, a JSON array, at least ``per_page``
    long.  ``kind`` is the body's known JSON top level, if already computed."""
    pp = per_page if isinstance(per_page, F.Column) else F.lit(per_page)
    is_array = is_json_array(body) if kind is None else (kind == F.lit("array"))
    return F.coalesce((F.col(status) == 200) & is_array
                      & (F.json_array_length(F.col(body)) >= pp), F.lit(False))
