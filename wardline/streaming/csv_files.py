"""Ingest comma-separated extract files as they land in a folder.

The file source records every file it has handed to a micro-batch in its
checkpoint, so each file is processed once across restarts.  Each
micro-batch parses its files (binding columns by each file's header) and
writes its rows and per-file profiles to folders named after the batch id,
replacing them, so a micro-batch replayed after a failure rewrites the same
output instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import join_path
from wardline.sources.csv_lines import parse_csv_files, text_blocks
from wardline.streaming.extract_streams import StreamPlaces, run

RAW_TABLE = "raw_encounters"
PROFILE_TABLE = "file_profiles"


def _without_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path.split("://", 1)[1] if "://" in path else path


def landed_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``(file_name, block_start, line)``; files are named relative to ``landing``."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = text_blocks(reader.load(landing))
    root = _without_scheme(landing).rstrip("/") + "/"
    path = F.col("file_name")
    return lines.withColumn("file_name", F.substring(path, F.instr(path, F.lit(root)) + F.lit(len(root)), 1 << 30))


def ingest_csv_stream(spark: SparkSession, landing: str, places: StreamPlaces,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every landed file once into the raw table; return the per-file profiles."""
    files = landed_files(spark, landing, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        rows, profile = parse_csv_files(batch)
        places.warehouse.write_batch(rows, RAW_TABLE, batch_id)
        places.warehouse.write_batch(profile, PROFILE_TABLE, batch_id)

    run(files.writeStream.foreachBatch(load).option("checkpointLocation", places.checkpoint))
    profiles = places.warehouse.path(PROFILE_TABLE)
    return spark.read.parquet(profiles).drop("batch")


def raw_table(spark: SparkSession, places: StreamPlaces) -> DataFrame:
    """All rows loaded so far by the landing-folder stream."""
    return spark.read.parquet(places.warehouse.path(RAW_TABLE)).drop("batch")


def landing_places(spark: SparkSession, landing: str) -> StreamPlaces:
    return StreamPlaces(spark, "csv_deliveries", join_path(landing))
