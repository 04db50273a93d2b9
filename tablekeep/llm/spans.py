"""Spans found in texts: finding them in batches, listing and summing them up.

A span is ``(start, end, kind)`` in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,end:long,base:boolean>>"


def find_spans(docs: DataFrame, key: str, text: str, scanner: Callable[[], Callable]) -> DataFrame:
    """``key`` and ``spans`` of every row of ``docs``, found by a scan of its whole text.

    ``scanner()`` runs once per task and returns the function from a text to
    its spans ``(start, end, kind, base)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner()
        for batch in batches:
            found = [
                [{"kind": kind, "start": a, "end": b, "base": base} for a, b, kind, base in scan(t.as_py() or "")]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span_type)], names=["key", "spans"])

    span_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
    )
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, spans {SPANS}").withColumnRenamed("key", key)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans: Column) -> Column:
    """SHA-256 of the listed base spans, as lower-case hex."""
    return F.sha2(listed(F.filter(spans, lambda s: s["base"])), 256)


def count_of(spans: Column, kind: str) -> Column:
    """The number of base spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")
