"""Request paths for the activity API, built as columns.  Credentials never go
into a path: the access token travels in a header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LISTING_PATH = "/api/v3/athlete/activities"
DETAIL_PATH = "/api/v3/activities/"
SORT_KEY = "start_date"


def listing_path(page: Column, per_page: Column, sort_key: str = SORT_KEY) -> Column:
    """``/api/v3/athlete/activities?page=P&per_page=N&order_by=start_date``."""
    return F.format_string(f"{LISTING_PATH}?page=%d&per_page=%d&order_by=%s",
                           page, per_page, F.url_encode(F.lit(sort_key)))


def detail_path(activity_id: Column) -> Column:
    """``/api/v3/activities/ID`` with the id in full decimal digits."""
    return F.concat(F.lit(DETAIL_PATH), activity_id.cast("bigint").cast("string"))
