"""Sources and sinks: the export reader, typed tables and the CSV writer."""

from incidentlens.sources.export import (
    convert_export,
    csv_scan,
    load_attack_records,
    read_attacks,
    read_countries,
    read_incidents,
    read_table,
    read_updates,
    table_path,
)
from incidentlens.sources.sink import csv_read_back, csv_sink, publish

__all__ = [
    "convert_export",
    "csv_read_back",
    "csv_scan",
    "csv_sink",
    "publish",
    "load_attack_records",
    "read_attacks",
    "read_countries",
    "read_incidents",
    "read_table",
    "read_updates",
    "table_path",
]
