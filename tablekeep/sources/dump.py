"""Multi-table text dumps: route lines to COPY sections, decode and parse them.

The input is one row per dump line: ``file_name``, ``line_no`` (from 1 within
a file) and ``line`` (the raw bytes).  A line's table depends on a header that
may lie anywhere before it, so routing cannot look at one line alone, and a
window over every line of a file would put a large file in one task.
Instead:

1. One scan keeps only the *markers*: ``\\.`` terminators, lines shaped like
   a COPY header and ``SET client_encoding`` lines.  Markers are a tiny
   fraction of the lines.
2. A window over the markers of each file finds the real headers (the first
   header after a terminator or the file start; header-shaped lines inside a
   section are data) and the terminator that ends each section.
3. Each section is an interval of line numbers.  Intervals are cut into
   fixed-size bins of line numbers, and lines join their bin's intervals on
   ``(file_name, bin)`` with a range filter, so a large file spreads over many
   join keys and no task holds a whole file.

The result does not depend on how the files are split or ordered when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.functions import text as tx

# `COPY <table> (<col>, <col>, ...) FROM stdin;` with ASCII names and single spaces.
NAME = r"[\x21-\x7E&&[^,()]]+"
HEADER = rf"^COPY ({NAME}) \(({NAME}(?:, {NAME})*)\) FROM stdin;\z"
# The line that ends a COPY section.
TERMINATOR = "\\."
# `SET client_encoding = '<name>';`
ENCODING = r"^SET client_encoding = '([^']*)';\z"
DEFAULT_ENCODING = tx.UTF8
# Width of the line-number bins used to join lines to their section.  A line is
# compared with every section of its bin, so bins are kept narrow; a long section
# costs one row per bin.
BIN_LINES = 1 << 12

SPLIT_COLUMNS = ["file_name", "line_no", "table_name", "columns", "line", "terminated"]
LOAD_COLUMNS = ["file_name", "line_no", "table_name", "columns", "fields", "error"]


def markers(lines: DataFrame) -> DataFrame:
    """Terminators, header-shaped lines and encoding lines."""
    text = tx.latin1_text(F.col("line"))
    kind = (
        F.when(text == F.lit(TERMINATOR), F.lit("end"))
        .when(text.rlike(HEADER), F.lit("header"))
        .when(text.rlike(ENCODING), F.lit("encoding"))
    )
    return lines.select(
        "file_name",
        "line_no",
        kind.alias("kind"),
        F.regexp_extract(text, HEADER, 1).alias("table_name"),
        F.split(F.regexp_extract(text, HEADER, 2), ", ").alias("columns"),
        F.upper(F.regexp_extract(text, ENCODING, 1)).alias("encoding"),
    ).where(F.col("kind").isNotNull())


def file_encodings(marks: DataFrame) -> DataFrame:
    """Per file with an encoding line, the upper-cased name in its first one."""
    return (
        marks.where(F.col("kind") == "encoding")
        .groupBy("file_name")
        .agg(F.min_by("encoding", "line_no").alias("encoding"))
    )


def sections(marks: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per real COPY header: file_name, header_line, end_line (NULL when
    the file ends first), last_line (the section's last data line number),
    table_name, columns, terminated."""
    bounds = marks.where(F.col("kind").isin("header", "end"))
    w = Window.partitionBy("file_name").orderBy("line_no")
    # Backwards, the next terminator is a running minimum, which takes one pass.
    following = Window.partitionBy("file_name").orderBy(F.desc("line_no")).rowsBetween(Window.unboundedPreceding, -1)
    opened = (
        bounds.withColumn("prev_kind", F.lag("kind").over(w))
        .withColumn("end_line", F.min(F.when(F.col("kind") == "end", F.col("line_no"))).over(following))
        .where((F.col("kind") == "header") & (F.col("prev_kind").isNull() | (F.col("prev_kind") == "end")))
    )
    last = lines.groupBy("file_name").agg(F.max("line_no").alias("file_last_line"))
    return opened.join(last, "file_name", "left").select(
        "file_name",
        F.col("line_no").alias("header_line"),
        "end_line",
        F.coalesce(F.col("end_line") - 1, F.col("file_last_line")).alias("last_line"),
        "table_name",
        "columns",
        F.col("end_line").isNotNull().alias("terminated"),
    )


def _section_bins(secs: DataFrame, encodings: DataFrame) -> DataFrame:
    """Sections with their file's encoding, one row per line-number bin they cover."""
    first_bin = F.floor((F.col("header_line") + 1) / BIN_LINES).cast("long")
    last_bin = F.floor(F.greatest(F.col("last_line"), F.col("header_line") + 1) / BIN_LINES).cast("long")
    return (
        secs.join(encodings, "file_name", "left")
        .withColumn("encoding", F.coalesce(F.col("encoding"), F.lit(DEFAULT_ENCODING)))
        .withColumn("bin", F.explode(F.sequence(first_bin, last_bin)))
    )


def route_with(
    lines: DataFrame, secs: DataFrame, encodings: DataFrame, cached: list[DataFrame] | None = None
) -> DataFrame:
    """Join ``lines`` to the sections ``secs`` (with the files' ``encodings``)
    through line-number bins.

    The section table is cached for the caller's later steps; it is added to
    ``cached`` so that a caller running many batches can release it."""
    table = _section_bins(secs, encodings).persist()
    if cached is not None:
        cached.append(table)
    in_section = (F.col("line_no") > F.col("header_line")) & (F.col("line_no") <= F.col("last_line"))
    return (
        lines.withColumn("bin", F.floor(F.col("line_no") / BIN_LINES).cast("long"))
        .join(table, ["file_name", "bin"], "inner")
        .where(in_section)
        .select(*SPLIT_COLUMNS, "header_line", "encoding")
    )


def route(lines: DataFrame) -> DataFrame:
    """Every data line with its section: the columns of ``dump_split`` plus
    ``header_line`` and the file's ``encoding``."""
    marks = markers(lines).persist()
    return route_with(lines, sections(marks, lines), file_encodings(marks))


def dump_split(lines: DataFrame) -> DataFrame:
    """One row per data line: file_name, line_no, table_name, columns, line
    (raw bytes) and terminated (the section has its terminator)."""
    return route(lines).select(*SPLIT_COLUMNS)


def decode_text(lines: DataFrame) -> DataFrame:
    """Every line decoded in its file's declared charset, with damage flags."""
    encodings = file_encodings(markers(lines))
    enc = F.coalesce(F.col("encoding"), F.lit(DEFAULT_ENCODING))
    decoded = lines.join(encodings, "file_name", "left").withColumn("encoding", enc)
    text = tx.decode_bytes(F.col("line"), F.col("encoding"))
    return decoded.select(
        "file_name",
        "line_no",
        "encoding",
        text.alias("text"),
        tx.is_damaged(text).alias("damaged"),
        tx.looks_utf8(F.col("line"), F.col("encoding")).alias("utf8_like"),
        tx.has_high_byte(F.col("line")).alias("non_ascii"),
    )


def copy_load(routed: DataFrame) -> DataFrame:
    """Parse routed data lines into text fields.

    ``\\N`` is NULL, an empty field is '', the escapes ``\\\\ \\t \\n \\r`` are
    undone; another backslash sequence sets error 'escape' (its field is NULL)
    and a field count unlike the header's sets 'field_count', which wins."""
    text = tx.decode_bytes(F.col("line"), F.col("encoding"))
    raw = tx.copy_fields(text)
    error = (
        F.when(F.size(raw) != F.size(F.col("columns")), F.lit("field_count"))
        .when(F.exists(raw, lambda f: ~tx.field_escape_ok(f)), F.lit("escape"))
    )
    return routed.select(
        "file_name",
        "line_no",
        "table_name",
        "columns",
        F.transform(raw, tx.unescape_field).alias("fields"),
        error.alias("error"),
        *[c for c in ("header_line", "line") if c in routed.columns],
    )


def section_counts(lines: DataFrame) -> DataFrame:
    """One row per COPY header: its table, columns, number of data lines and
    whether a terminator ends it.  Lines are numbered without gaps, so the
    section's bounds give their number."""
    return sections(markers(lines), lines).select(
        "file_name",
        "header_line",
        "table_name",
        "columns",
        F.greatest(F.col("last_line") - F.col("header_line"), F.lit(0)).cast("long").alias("data_lines"),
        "terminated",
    )


def damage_report(lines: DataFrame) -> DataFrame:
    """Per file: declared encoding, number of lines, non-ASCII, damaged and
    UTF-8-looking lines.  Nothing is repaired."""
    decoded = decode_text(lines)
    return decoded.groupBy("file_name").agg(
        F.max("encoding").alias("encoding"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("non_ascii").alias("non_ascii_lines"),
        F.count_if("damaged").alias("damaged_lines"),
        F.count_if("utf8_like").alias("utf8_like_lines"),
    )
