"""Comma-separated extract files held as text lines.

Each file has a header line first, naming the attributes in its own order and
spelling (``A1Cresult``, ``glyburide-metformin``), so columns are bound by
header name, never by position.  Every line is parsed independently on the
executors and joined to its file's header, so one large file spreads over many
tasks.  Lines come from a table of ``(file_name, line_no, line)`` rows or from
the files themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.nulls import NULL_TOKENS, is_missing, null_if_token
from wardline.session import checkpoint_dir
from wardline.sources.schema import ENCOUNTER_ATTRIBUTES

# Headers of up to this many files are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_HEADERS = 10_000

# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.
_FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_csv_fields(line: Column) -> Column:
    """Fields of one CSV line: split outside quotes, enclosing quotes removed, '""' read as '"'."""
    raw = F.split(line, _FIELD_SEPARATOR, -1)
    return F.transform(raw, lambda x: F.when(
        (F.length(x) >= 2) & x.startswith('"') & x.endswith('"'),
        F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(x))


def header_name(field: Column) -> Column:
    """Column a header field binds to: lower case with '-' as '_'."""
    return F.replace(F.lower(field), F.lit("-"), F.lit("_"))


def parse_csv_lines(lines: DataFrame, tokens=NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Parse ``(file_name, line_no, line)`` into typed encounter rows and a per-file profile.

    Returns ``(rows, profile)``.  ``rows`` holds the 50 attributes typed as in
    the extract (a missing attribute is all NULL, unknown columns are dropped)
    plus ``file_name``; one row per non-empty data line, repeats included.
    ``profile`` is ``(file_name, rows, columns, missing_cells)`` with one row
    per file, where missing cells are NULL or absent fields over the header's
    columns.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "").alias("text")
    header = lines.where(F.col("line_no") == 1).select("file_name", text)
    return _bind_by_name(header, lines.where(F.col("line_no") > 1).select("file_name", text), tokens)


def parse_csv_files(blocks: DataFrame, tokens=NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Parse the lines of ``text_blocks`` like ``parse_csv_lines``.

    A file's header is the first line of its first block.  Lines that repeat it,
    as in files put together from several, are not data.  A file without any line
    has no profile.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "").alias("text")
    opening = blocks.where(F.col("block_start") == 0).select("file_name", text, F.monotonically_increasing_id().alias("place"))
    header = opening.groupBy("file_name").agg(F.min_by("text", "place").alias("text"))
    return _bind_by_name(header, blocks.select("file_name", text), tokens, header_in_data=True)


def _bind_by_name(header: DataFrame, data: DataFrame, tokens, header_in_data: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed rows and per-file profile of ``data`` lines, given the one ``header`` line of each file."""
    checkpoint_dir(header.sparkSession)
    header = header.checkpoint()
    names = F.transform(split_csv_fields(F.col("text")), header_name)
    # Per file: the header's width and, for each known attribute, its 1-based field position (0 if absent).
    headers = (header.select("file_name", F.col("text").alias("opening"), names.alias("header"))
               .select("file_name", "opening", F.size("header").alias("ncols"),
                       *[F.array_position("header", F.lit(n)).cast("int").alias(f"_at_{n}")
                         for n, _ in ENCOUNTER_ATTRIBUTES]))
    few = header.count() <= MAX_BROADCAST_HEADERS
    data = data.where(F.col("text") != "").join(F.broadcast(headers) if few else headers, "file_name")
    if header_in_data:
        data = data.where(F.col("text") != F.col("opening"))
    data = data.withColumn("fields", split_csv_fields(F.col("text")))
    # Null tokens are applied once to the whole field list; each attribute is then one lookup.
    values = data.select("*", F.transform("fields", lambda x: null_if_token(x, tokens)).alias("values"))

    def attribute(name: str, dtype) -> Column:
        pos = F.col(f"_at_{name}")
        return F.get(F.col("values"), F.when(pos > 0, pos - 1)).cast(dtype).alias(name)

    rows = values.select(*[attribute(n, t) for n, t in ENCOUNTER_ATTRIBUTES], "file_name")

    ncols = F.col("ncols")
    present = F.size(F.filter(F.slice(F.col("fields"), 1, ncols), lambda x: ~is_missing(x, tokens)))
    stats = (data.groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum((ncols - present).cast("long")).alias("missing_cells")))
    profile = (headers.join(stats, "file_name", "left")
               .select("file_name",
                       F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
                       F.col("ncols").cast("int").alias("columns"),
                       F.coalesce("missing_cells", F.lit(0).cast("long")).alias("missing_cells")))
    return rows, profile


def text_blocks(files: DataFrame) -> DataFrame:
    """``(file_name, block_start, line)`` of a text source; files are split into blocks read by separate tasks."""
    return files.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line"))


def load_encounter_csv(lines: DataFrame, warehouse, table: str = "raw_encounters",
                       tokens=NULL_TOKENS) -> DataFrame:
    """Load extract files into the raw encounter table, replacing its contents.

    Returns the per-file profile.  Rerunning on the same lines writes an
    identical table.
    """
    rows, profile = parse_csv_lines(lines, tokens)
    warehouse.replace(rows, table)
    return profile


def load_encounter_files(spark: SparkSession, paths: list[str], warehouse, table: str = "raw_encounters",
                         tokens=NULL_TOKENS) -> DataFrame:
    """Load extract files from ``paths`` like ``load_encounter_csv``; a missing path is an error."""
    rows, profile = parse_csv_files(text_blocks(spark.read.text(paths, lineSep="\n")), tokens)
    warehouse.replace(rows, table)
    return profile
