"""Jobs over a corpus folder: each takes ``(spark, corpus_dir)`` and applies one operator
to whole tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm import (decontamination, filter_audit, line_dedup, mixing, ngram_join, personal_data, quality, secret_scan,
                            sharding, source_divergence, successors, toxicity, url_filter)
from pacekeeper.llm.tables import read

URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)
SHARDS = 8
#: Words in a host's name that put it on the list of blocked hosts.
BLOCKED_HOST_WORDS = ("spam", "pills", "casino", "porn", "viagra")


def fingerprint_edits(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced copy, with their likeness."""
    return successors.compare_with_edits(read(spark, corpus_dir, "documents"))


def mix_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return mixing.mix(read(spark, corpus_dir, "documents"))


def find_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Credentials in every document."""
    documents = read(spark, corpus_dir, "documents")
    return secret_scan.scan(documents, secret_scan.fit(documents))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for judging the scores."""
    documents = read(spark, corpus_dir, "documents")
    model = toxicity.fit(documents, read(spark, corpus_dir, "labels").where(~_held_out()))
    return toxicity.score(documents, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def judge_urls(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = read(spark, corpus_dir, "pages")
    host, _ = url_filter.split_url(F.col("url"))
    hosts = pages.select(host.alias("host")).distinct()
    return url_filter.judge(pages, URL_RULES, hosts.where(F.col("host").rlike("|".join(BLOCKED_HOST_WORDS))))


def select_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The documents that importance resampling keeps."""
    return quality.resample(read(spark, corpus_dir, "documents"), read(spark, corpus_dir, "labels"))


def remove_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_dedup.remove_common_lines(read(spark, corpus_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, also a re-parameterised one."""
    return decontamination.find_leaks(read(spark, corpus_dir, "documents"), read(spark, corpus_dir, "benchmark"))


def group_similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with the smallest id among the texts it is linked to by similarity."""
    return ngram_join.similar_documents(read(spark, corpus_dir, "documents"))


def find_personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read(spark, corpus_dir, "documents"))


def audit_filters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order they could run in."""
    return filter_audit.audit(read(spark, corpus_dir, "documents"), read(spark, corpus_dir, "labels"))


def shard_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle."""
    placed = sharding.shard_documents(read(spark, corpus_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def compare_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which words each favours."""
    return source_divergence.divergence(read(spark, corpus_dir, "documents"))
