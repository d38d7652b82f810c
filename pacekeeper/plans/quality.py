"""Jobs that check, clean and report on recorded detail responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekeeper.functions.json import body_kind, variant_integer, variant_string
from pacekeeper.functions.keys import content_key
from pacekeeper.functions.time import utc_date
from pacekeeper.operators import details as D
from pacekeeper.operators.parsing import parse_document, payload_schema
from pacekeeper.operators.validation import mark_valid_json, quarantine_rejects as rejects
from pacekeeper.schema import COLUMN_NAMES
from pacekeeper.session import ensure_json_settings
from pacekeeper.sources import tables

DETAIL_KEYS = ["account_id", "activity_id", "status", "fetched_at"]


def validate_json(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each recorded detail response with ``is_valid``: its body is one well-formed
    JSON object.  ``strict`` fails the job on the first invalid body instead."""
    det = tables.activity_details(spark, tables_dir)
    return mark_valid_json(det, "body", "is_valid", strict=strict).select(*DETAIL_KEYS, "is_valid")


def extract_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detail response: the top-level ``id`` and ``athlete.id`` as exact 64-bit
    integers, ``start_date`` and ``message`` as text.  Of a repeated key the last value
    counts; integers never pass through a double, and a string such as ``"3"`` in an
    integer field reads as null.  Bodies that are not well-formed JSON give nulls."""
    ensure_json_settings(spark)
    det = tables.activity_details(spark, tables_dir)
    v = F.col("v")
    return (det.select(*DETAIL_KEYS, F.when(body_kind(det).isNotNull(), F.try_parse_json("body")).alias("v"))
            .select(*DETAIL_KEYS, variant_integer(v, "$.id").alias("doc_id"), variant_integer(v, "$.athlete.id").alias("athlete_id"),
                    variant_string(v, "$.start_date").alias("start_date"), variant_string(v, "$.message").alias("message")))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused listing or detail response, with ``reason`` status, malformed or shape."""
    return rejects(tables.listing_pages(spark, tables_dir), tables.activity_details(spark, tables_dir))


def latest_detail_per_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest usable detail document of each activity, with its usable-fetch count."""
    return D.latest_detail_per_activity(tables.activity_details(spark, tables_dir))


def account_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: listing and detail calls by outcome, and the last successful fetch.

    Both response tables are reduced per account with one combinable aggregation
    (a hot account is pre-aggregated in every task), then joined to the accounts,
    one row each side."""
    ensure_json_settings(spark)
    lst = tables.listing_pages(spark, tables_dir)
    det = tables.activity_details(spark, tables_dir)
    calls = (lst.select("account_id", "status", "fetched_at", body_kind(lst).alias("kind"))
             .unionByName(det.select("account_id", "status", "fetched_at", body_kind(det).alias("kind"))))
    s = F.col("status")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    per_account = calls.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("calls"),
        n(s == 200).alias("ok"),
        n(s == 429).alias("throttled"),
        n(s == 401).alias("unauthorized"),
        n(s == 404).alias("not_found"),
        n(s.between(500, 599)).alias("server_error"),
        n((s == 200) & F.col("kind").isNull()).alias("malformed"),
        F.max(F.when(s == 200, F.col("fetched_at"))).alias("last_ok_at"))
    counts = ["calls", "ok", "throttled", "unauthorized", "not_found", "server_error", "malformed"]
    acc = tables.accounts(spark, tables_dir).select("account_id")
    return (acc.join(per_account, "account_id", "left")
            .select("account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                    "last_ok_at"))


def duplicate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail responses landed more than once with identical content (null equals
    null), with the number of copies.  Copies are counted by a content key; only
    repeated responses are shuffled with their bodies."""
    det = tables.activity_details(spark, tables_dir)
    cols = ["account_id", "activity_id", "status", "fetched_at", "body"]
    keyed = det.select(*cols, content_key(*cols).alias("_key"))
    repeated = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return keyed.join(repeated, "_key").dropDuplicates(["_key"]).select(*cols, "copies")


def edited_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities whose usable detail parsed to more than one version (all 63 payload
    columns compared), with the first and last usable fetch.  Versions are counted
    per (activity, content key of the parsed record), then per activity, both
    combinable; the shuffle carries 32-byte keys, not documents."""
    usable = D.usable_details(tables.activity_details(spark, tables_dir))
    versions = (usable.select("activity_id", "fetched_at", content_key(parse_document("body")).alias("v"))
                .groupBy("activity_id", "v")
                .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")))
    return (versions.groupBy("activity_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("first").alias("first_fetched_at"),
                 F.max("last").alias("last_fetched_at"))
            .where(F.col("versions") >= 2))


def unknown_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of usable detail documents that the fixed schema drops (exact
    case), with the number of documents holding each."""
    usable = D.usable_details(tables.activity_details(spark, tables_dir))
    keys = usable.select(F.explode(F.array_distinct(F.json_object_keys("body"))).alias("json_key"))
    known = F.array(*[F.lit(c) for c in COLUMN_NAMES])
    return (keys.where(~F.array_contains(known, F.col("json_key")))
            .groupBy("json_key").agg(F.count(F.lit(1)).alias("rows")))


def type_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload column, how many usable documents held a non-null value there
    that the fixed schema read as null (a number in ``pr_count``, text in a flag).

    Only non-text columns can lose a value (a text column takes any JSON value as
    text), so both parses are narrowed to those 13: every one read as text
    (present and not JSON null) against the typed parse, in one pass and one
    combinable aggregation."""
    usable = D.usable_details(tables.activity_details(spark, tables_dir))
    typed_fields = [f for f in payload_schema().fields if not isinstance(f.dataType, T.StringType)]
    names = [f.name for f in typed_fields]
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in names])
    parsed = usable.select(F.from_json("body", as_text).alias("raw"),
                           F.from_json("body", T.StructType(typed_fields)).alias("typed"))
    sums = parsed.agg(*[
        F.count(F.when(F.col(f"raw.`{c}`").isNotNull() & F.col(f"typed.`{c}`").isNull(), F.lit(1))).alias(c)
        for c in names])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("mismatches"))
                                for c in names]))
    return (sums.select(pairs.alias("p")).select("p.column_name", "p.mismatches")
            .where(F.col("mismatches") > 0))


def approx_distinct_activities_per_day(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct successfully fetched activities per UTC day of fetch, estimated with an
    HLL sketch (DataSketches; exact while a day has few ids, about 1% error above).
    Sketches merge map-side, so a busy day never gathers its ids in one task."""
    usable = D.usable_details(tables.activity_details(spark, tables_dir))
    return (usable.groupBy(utc_date(F.col("fetched_at")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("activity_id", lg_config_k)).alias("est_activities")))


def approx_body_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of body size (code points) per status, from a
    mergeable quantile summary (rank error about 1/accuracy); ``n`` is exact."""
    det = tables.activity_details(spark, tables_dir).where(F.col("body").isNotNull())
    size = F.length("body")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (det.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("status", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def approx_heavy_accounts(spark: SparkSession, tables_dir: str, support: float = 0.045) -> DataFrame:
    """Accounts producing at least about ``support`` of all detail responses.

    Per-account counts combine map-side (so the heavy account itself never lands
    in one task) and the total is one more combinable count; every account at or
    above 5% appears, none below 4.5%.  Counts are exact, well within the 0.5%."""
    det = tables.activity_details(spark, tables_dir).select("account_id")
    per = det.groupBy("account_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = det.agg(F.count(F.lit(1))).scalar()
    return per.where(F.col("est_rows") >= F.lit(support) * total).select("account_id", "est_rows")


def sample_documents_for_review(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                                seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of usable detail responses: each row, copies
    included, is kept independently with probability ``fraction``.  The choice hashes the
    row's file and place in it, so it does not depend on how Spark splits the files."""
    details = tables.activity_details(spark, tables_dir)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), 12) / F.lit(float(1 << 52))
    usable = D.usable_details(details.where(draw < fraction))
    cols = ["account_id", "activity_id", "status", "fetched_at", "body"]
    return usable.select(*cols)
