"""Dump files as numbered raw lines, the form that all dump jobs start from.

Only the byte 0x0A ends a line.  Bytes are never decoded or changed, so a file's
charset can be decided later from its own lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_dump_files(spark: SparkSession, path: str, split_bytes: int | None = None) -> DataFrame:
    """``file_name, line_no, line`` of every file in the folder ``path``.

    Large files are read in parallel splits.  A line's number is its place in its
    split plus the lines of the file's earlier splits, so no task sees a whole
    file.  ``split_bytes`` sets the size of the splits for this read.  Spark
    skips files whose names start with ``_`` or ``.``."""
    reader = spark.read.option("lineSep", "\n")
    if split_bytes:
        reader = reader.option("maxPartitionBytes", split_bytes)
    at = F.col("_metadata")
    lines = reader.text(path).select(
        at["file_path"].alias("path"),
        at["file_name"].alias("file_name"),
        at["file_size"].alias("file_size"),
        at["file_block_start"].alias("start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("line"),
    )
    splits = lines.groupBy("path", "start").agg(
        F.min("place").alias("first"),
        F.count("*").alias("n"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.first("file_size").alias("size"),
    )
    whole = Window.partitionBy("path")
    before = F.sum("n").over(whole.orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    # The reader drops a byte order mark; the file's size tells that it was there.
    marked = F.col("size") - F.sum("bytes").over(whole) >= len(BYTE_ORDER_MARK) - 1
    splits = splits.select("path", "start", "first", F.coalesce(before, F.lit(0)).alias("before"), marked.alias("marked"))
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    mark = F.when(F.col("marked") & (line_no == 1), F.lit(BYTE_ORDER_MARK)).otherwise(F.lit(b""))
    return lines.join(splits, ["path", "start"]).select("file_name", line_no.alias("line_no"), F.concat(mark, "line").alias("line"))


def content_lines(files: DataFrame, name: str = "file_name", content: str = "content") -> DataFrame:
    """The same lines for ``files`` that hold one whole file per row."""
    pieces = F.split(F.decode(F.col(content), "ISO-8859-1"), "\n", -1)
    ended = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    found = files.select(F.col(name).alias("file_name"), F.posexplode(ended).alias("pos", "text"))
    return found.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), _bytes(F.col("text")).alias("line"))


def _bytes(text: Column) -> Column:
    return F.encode(text, "ISO-8859-1")
