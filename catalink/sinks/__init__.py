"""Writers for snapshots, JSON Lines, CSV and single-file JSON arrays, with their readers back."""

from catalink.sinks.files import (
    read_csv_back,
    read_json_array,
    read_jsonl,
    write_csv,
    write_json_array,
    write_jsonl,
    write_snapshot,
)

__all__ = [
    "read_csv_back",
    "read_json_array",
    "read_jsonl",
    "write_csv",
    "write_json_array",
    "write_jsonl",
    "write_snapshot",
]
