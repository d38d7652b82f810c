"""Content keys: a fixed-size stand-in for a whole record in grouping and counting.

Grouping by a 64-column row or a parsed document shuffles the row itself;
grouping by its SHA-256 shuffles 32 bytes.  ``to_json`` of a struct with a fixed
schema is injective (names and order are fixed, text is escaped), so two
records share a key only if they are equal or SHA-256 collides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Microsecond timestamps, so instants that differ below a millisecond keep apart.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                 "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def content_key(*cols: str | Column) -> Column:
    """SHA-256 (hex) of the JSON text of ``struct(cols)``; nulls count as values."""
    return F.sha2(F.to_json(F.struct(*cols), _JSON_OPTIONS), 256)
