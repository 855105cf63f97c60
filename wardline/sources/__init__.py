"""Table scans, text loaders and the stored-table writer."""

from wardline.sources.tables import Warehouse, read_table, publish_view
from wardline.sources.csv_lines import parse_csv_lines, load_encounter_csv, load_encounter_files
from wardline.sources.sectioned import read_lookup_files, split_sectioned_lines, lookup_tables, latest_lookup

__all__ = [
    "Warehouse", "read_table", "publish_view",
    "parse_csv_lines", "load_encounter_csv", "load_encounter_files",
    "read_lookup_files", "split_sectioned_lines", "lookup_tables", "latest_lookup",
]
