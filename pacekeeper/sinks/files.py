"""Landing of raw documents as JSON Lines text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_lines(df: DataFrame, path: str, column: str = "value", partition_by: list[str] | None = None) -> None:
    """Write one document per line, text unchanged, to new files under ``path``.

    Lines end in ``\\n``; documents must not contain a line break (JSON text keeps
    them escaped)."""
    out = df.select(F.col(column).alias("value"), *(partition_by or []))
    writer = out.write.option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
