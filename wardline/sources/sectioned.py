"""Sectioned lookup files: several ``id,description`` tables in one text file.

A section opens with an exact header line such as
``admission_type_id,description`` and holds the lines up to the next header.
Lines are stripped of surrounding white space and blank ones are skipped;
text before the first header is dropped, and a header seen again in the same
file discards that section's earlier lines from the file.  Lookup files are
small code tables, so each file is ordered within one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import path_exists

# Header line that opens each section, and the section it names.
SECTION_HEADERS = {
    "admission_type_id,description": "admission_type",
    "discharge_disposition_id,description": "discharge_disposition",
    "admission_source_id,description": "admission_source",
}
SECTIONS = tuple(SECTION_HEADERS.values())

# Unicode white space at either end of a line; a byte-order mark is not white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def read_lookup_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of those lookup files that exist, as ``(file_name, line_no, line)``.

    Lookup files are small code lists, so each is read whole to number its lines.
    A missing file is skipped: codes are then reported without a description.
    """
    found = [path for path in paths if path_exists(spark, path)]
    if not found:
        return spark.createDataFrame([], "file_name string, line_no long, line string")
    files = spark.read.text(found, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), "value")
    lines = F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)
    return files.select("file_name", F.posexplode(lines).alias("place", "line")).select(
        "file_name", (F.col("place") + 1).cast("long").alias("line_no"), "line")


def split_sectioned_lines(lines: DataFrame, headers: dict[str, str] | None = None) -> DataFrame:
    """Assign each data line of ``(file_name, line_no, line)`` to its section.

    Returns ``(file_name, line_no, section, id, description)``: ``id`` is the
    text before the first comma when it is a whole number (else NULL) and
    ``description`` the text after it, unchanged, or NULL without a comma.
    """
    headers = headers or SECTION_HEADERS
    text = F.regexp_replace(F.col("line"), _EDGE_SPACE, "")
    header_section = None
    for header, section in headers.items():
        cond = F.col("text") == header
        header_section = (F.when(cond, F.lit(section)) if header_section is None
                          else header_section.when(cond, F.lit(section)))

    rows = (lines.select("file_name", "line_no", text.alias("text"))
            .where(F.col("text") != "")
            .withColumn("header_section", header_section))

    in_order = Window.partitionBy("file_name").orderBy("line_no")
    whole_file = Window.partitionBy("file_name")
    opened = F.last(F.when(F.col("header_section").isNotNull(),
                           F.struct(F.col("line_no").alias("at"), F.col("header_section").alias("section"))),
                    ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_header = F.map_from_arrays(
        F.array(*[F.lit(s) for s in headers.values()]),
        F.array(*[F.max(F.when(F.col("header_section") == s, F.col("line_no"))).over(whole_file)
                  for s in headers.values()]))

    assigned = (rows.withColumn("opened", opened)
                .withColumn("last_header", last_header)
                .where(F.col("header_section").isNull() & F.col("opened").isNotNull())
                .where(F.col("opened.at") == F.col("last_header")[F.col("opened.section")]))

    has_comma = F.instr(F.col("text"), ",") > 0
    id_text = F.when(has_comma, F.substring_index(F.col("text"), ",", 1)).otherwise(F.col("text"))
    description = F.when(has_comma, F.expr("substr(text, instr(text, ',') + 1)"))
    return assigned.select(
        "file_name",
        "line_no",
        F.col("opened.section").alias("section"),
        F.when(id_text.rlike("^[+-]?[0-9]+$"), id_text.try_cast("bigint")).alias("id"),
        description.alias("description"),
    )


def lookup_tables(rows: DataFrame, sections=SECTIONS) -> dict[str, DataFrame]:
    """One ``ids_<section>(<section>_id, description)`` relation per section that has rows."""
    present = {r["section"] for r in rows.select("section").distinct().collect()}
    return {
        f"ids_{s}": rows.where(F.col("section") == s)
        .select(F.col("id").alias(f"{s}_id"), "description")
        for s in sections if s in present
    }


def latest_lookup(rows: DataFrame) -> DataFrame:
    """Decoding table ``(section, id, description)``: one row per section and non-NULL id.

    The row from the file whose name sorts last (byte order), then its highest
    line number, wins.
    """
    return (rows.where(F.col("id").isNotNull())
            .groupBy("section", "id")
            .agg(F.max_by("description", F.struct("file_name", "line_no")).alias("description")))
