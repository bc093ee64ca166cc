"""Table scans, topic readers and writers, and batch-keyed sinks."""
from postpulse.sources.ledger import BatchLedger
from postpulse.sources.tables import archive_scan, read_table, table_path, with_event_time

__all__ = [
    "BatchLedger",
    "archive_scan",
    "read_table",
    "table_path",
    "with_event_time",
]
