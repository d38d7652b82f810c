"""Saved JSON documents read as text, never parsed or inferred on the way in.

``spark.read.json`` would keep the original number text and spacing and infer a
schema from a sample; here every path reads text first and parses it later with
the one fixed schema, so files and API responses load identically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "value string"


def scan_json_documents(spark: SparkSession, path: str | list[str], *,
                        one_document_per_file: bool = False) -> DataFrame:
    """One row per line of the JSON Lines files under ``path`` (column ``value``).

    Lines are split on ``\\n`` only, so a stray ``\\r`` inside a line stays part of
    it; empty lines are kept.  With ``one_document_per_file`` each file is one row."""
    reader = spark.read.schema(DOCUMENT_SCHEMA)
    if one_document_per_file:
        return reader.option("wholetext", True).text(path)
    return reader.option("lineSep", "\n").text(path)


def documents_from_rows(spark: SparkSession, rows: list[str]) -> DataFrame:
    """A small in-memory list of documents as the same one-column table."""
    return spark.createDataFrame([(r,) for r in rows], DOCUMENT_SCHEMA)
