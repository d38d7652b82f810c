"""Operators over recorded activity detail responses.

Selections of "the newest response per key" are one aggregation with a ``max``
over a struct instead of a window: the aggregate combines map-side, so exact
copies and repeated fetches of a hot key collapse in every task before the
shuffle, and no task ever holds a whole hot group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.json import usable_response
from pacekeeper.session import ensure_json_settings


def usable_details(details: DataFrame) -> DataFrame:
    """Rows with HTTP 200 whose body is one well-formed JSON object."""
    ensure_json_settings(details.sparkSession)
    # the plain comparison reaches the Parquet reader
    return details.where(F.col("status") == 200).where(usable_response(details, "object"))


def descending_text_key(c: F.Column) -> F.Column:
    """A key whose ascending order is the descending order of the text ``c``.

    The UTF-8 bytes as hex, each digit mirrored (0<->F), then ``G`` so a prefix
    sorts after its extensions.  Lets a ``max`` over a struct prefer the smaller
    text on a tie, in one combinable aggregate."""
    mirrored = F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.concat(mirrored, F.lit("G"))


def newest_usable() -> F.Column:
    """``max`` over usable rows: latest ``fetched_at``, then larger body, then smaller account."""
    return F.max(F.struct("fetched_at", "body", descending_text_key(F.col("account_id")).alias("k"),
                          "account_id"))


def latest_detail_per_activity(details: DataFrame) -> DataFrame:
    """Newest usable detail of each activity: ``activity_id, account_id, fetched_at,
    body, n_fetches``.  Ties on ``fetched_at`` go to the larger body, then the
    smaller account; ``n_fetches`` counts usable rows, repeats included."""
    best = (usable_details(details).groupBy("activity_id")
            .agg(newest_usable().alias("best"), F.count(F.lit(1)).alias("n_fetches")))
    return best.select("activity_id", "best.account_id", "best.fetched_at", "best.body", "n_fetches")


def latest_response_per_request(details: DataFrame) -> DataFrame:
    """Newest recorded response per ``(account_id, activity_id)``, usable or not:
    ties on ``fetched_at`` prefer status 200, then the larger body."""
    return (details.groupBy("account_id", "activity_id")
            .agg(F.max(F.struct("fetched_at", (F.col("status") == 200).alias("ok"),
                                "body", "status")).alias("r"),
                 F.count(F.lit(1)).alias("attempts"))
            .select("account_id", "activity_id", "r.fetched_at", "r.status", "r.body", "attempts"))


def lookup_details(ids: DataFrame, details: DataFrame) -> DataFrame:
    """Left join of listed ids to their newest recorded detail response.

    ``ids`` has ``account_id, page, pos, activity_id``; the result adds ``status``
    and ``body`` (both null when the id was never fetched).  The responses are
    narrowed to the listed ids and reduced to one row per request before the join, so
    the join is one-to-one per listed row and a hot account cannot fan out."""
    listed = ids.select("account_id", "activity_id").distinct()
    latest = latest_response_per_request(details.join(listed, ["account_id", "activity_id"], "left_semi")).select("account_id", "activity_id", "status", "body")
    return (ids.join(latest, ["account_id", "activity_id"], "left")
            .select("account_id", "page", "pos", "activity_id", "status", "body"))
