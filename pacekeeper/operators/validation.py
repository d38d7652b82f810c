"""Checks that decide which recorded responses the load accepts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.json import body_kind
from pacekeeper.session import ensure_json_settings


def mark_valid_json(df: DataFrame, body: str = "body", out: str = "is_valid", *,
                    strict: bool = False) -> DataFrame:
    """Add ``out``: the body is one well-formed JSON object (status plays no part).

    In strict mode the first invalid row fails the job (``raise_error``) instead of
    being marked; the check stays inside the scan's codegen stage either way."""
    ensure_json_settings(df.sparkSession)
    valid = F.coalesce(body_kind(df, body) == F.lit("object"), F.lit(False))
    if strict:
        valid = F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.lit(f"response body is not a well-formed JSON object ({body})")))
    return df.withColumn(out, valid)


def rejection_reason(status: str, kind: F.Column, expected: str) -> F.Column:
    """Why a response is refused: ``status`` (not 200), ``malformed`` (null, empty or
    not well-formed JSON: ``kind`` is null) or ``shape`` (well-formed, but not the
    ``expected`` top level); null when it is accepted.  ``kind`` appears once."""
    ok = F.col(status) == 200
    outcome = (F.when(kind == F.lit(expected), F.lit(None).cast("string"))
               .when(kind.isNotNull(), F.lit("shape")).otherwise(F.lit("malformed")))
    return F.when(ok, outcome).otherwise(F.lit("status"))


def _rejected(df: DataFrame, reason: F.Column, cols: list) -> DataFrame:
    """Rows with a reason, one evaluation each: the reason list is empty for accepted
    rows and exploding it drops them, where a filter would compute it twice."""
    return df.select(*cols, F.explode(F.array_compact(F.array(reason))).alias("reason"))


def quarantine_rejects(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Every refused listing or detail response, repeats kept, with its reason."""
    ensure_json_settings(listing.sparkSession)
    lst = _rejected(listing, rejection_reason("status", body_kind(listing), "array"),
                    [F.lit("listing").alias("source"), "account_id", "page",
                     F.lit(None).cast("bigint").alias("activity_id"), "status", "fetched_at", "body"])
    det = _rejected(details, rejection_reason("status", body_kind(details), "object"),
                    [F.lit("detail").alias("source"), "account_id", F.lit(None).cast("int").alias("page"),
                     "activity_id", "status", "fetched_at", "body"])
    cols = ["source", "account_id", "page", "activity_id", "status", "fetched_at", "reason", "body"]
    return lst.select(*cols).unionByName(det.select(*cols))
