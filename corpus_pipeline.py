"""From crawled documents to a training mix.

``STAGES`` run in order.  Each is a function of ``(spark, docs, corpus_dir)`` that works on
everything its predecessor kept; its result is written as Parquet and read back as the next
stage's input, so a lost executor or a stopped run costs one stage at most.  All but the
last keep the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.llm import decontamination, line_dedup, mixing, ngram_join, quality
from pacekeeper.llm.tables import read, settle


def drop_poor_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the documents that importance resampling towards good text draws."""
    return quality.keep_good(docs, read(spark, corpus_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Take out lines that many sources share; every document stays."""
    return line_dedup.remove_common_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_leaks(docs, read(spark, corpus_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One row per copy of a document that the mix takes."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality", drop_poor_quality),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of the corpus folder."""
    docs = read(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, corpus_dir), name.replace(" ", "-"))
    return docs
