"""How far a fingerprint follows an edit: every document against a half-replaced copy.

Each text's last half is replaced by the start of the next document's text, in ascending
order of ``doc_id``, and both texts are fingerprinted.  The texts are range-partitioned
and sorted once; each task walks its range holding two texts at a time.  Only the first
and last document of each range are carried over to a small second step that joins
neighbouring ranges."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.fingerprints import fingerprint, likeness
from pacekeeper.llm.tables import settle

_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
           "near_edited double, near_next double")
_WALK = _RESULT + ", text string, part int, place int"
_NAMES = [x.split()[0] for x in _WALK.split(", ")]


def replace_tail(text: str, following: str) -> str:
    """``text`` with its last half (rounded down) replaced by as much of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(doc_id, text: str, mark: bytes, next_text: str, next_mark: bytes) -> tuple:
    edited = replace_tail(text, next_text)
    edited_mark = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), mark, edited_mark,
            likeness(mark, edited_mark), likeness(mark, next_mark))


def _table(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=_NAMES)
    return out.astype({"doc_id": "Int64", "n_chars": "Int64", "part": "Int32", "place": "Int32"})


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of the result, then for the range's first (place 0) and last (1) document a row with its text."""
    part, held = TaskContext.get().partitionId(), None
    edge = lambda doc, place: (doc[0], None, None, doc[2], None, None, None, doc[1], part, place)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
            doc = (None if pd.isna(doc_id) else int(doc_id), text, fingerprint(text))
            rows.append(edge(doc, 0) if held is None else (*_compare(*held, *doc[1:]), None, None, None))
            held = doc
        yield _table(rows)
    if held is not None:
        yield _table([edge(held, 1)])


def _join_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            [_compare(None if pd.isna(r.doc_id) else int(r.doc_id), r.text, r.fingerprint, r.next_text, r.next_mark)
             for r in batch.itertuples()], columns=_NAMES[:7]).astype({"doc_id": "Int64", "n_chars": "Int64"})


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    One row per row of ``documents`` (columns ``doc_id`` and ``text``; others are ignored).
    A null text counts as empty.  Rows without an id come last, rows that share an id are
    ordered by a hash of their text; after the last document comes the first.  A single
    document follows itself; an empty table gives an empty result."""
    order = [F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text")]
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    walked = settle(docs.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("doc_id", F.col("doc_id")).mapInPandas(_walk, _WALK), "edits")
    edges = walked.where("part is not null")
    # Two rows per range: place the first document of each range beside the last of the one before.
    firsts = edges.where("place = 0").selectExpr("part", "text next_text", "fingerprint next_mark")
    ranks = sorted(r.part for r in edges.where("place = 0").select("part").collect())
    after = dict(zip(ranks, ranks[1:] + ranks[:1]))
    following = documents.sparkSession.createDataFrame(list(after.items()), "part int, next int")
    joined = (edges.where("place = 1").join(following, "part")
              .join(firsts.withColumnRenamed("part", "next"), "next")
              .select("doc_id", "text", "fingerprint", "next_text", "next_mark")
              .mapInPandas(_join_ranges, _RESULT))
    return (walked.where("part is null").drop("text", "part", "place").unionByName(joined)
            .withColumn("fingerprint", F.lower(F.hex("fingerprint")))
            .withColumn("edited_fingerprint", F.lower(F.hex("edited_fingerprint"))))
