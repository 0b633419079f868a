"""Writers: batch tables, the date-partitioned summary table, quarantine, exports and snapshots."""

from firecell.sinks.batches import BatchTable
from firecell.sinks.catalog import define_summary_table, recover_partitions, query_day
from firecell.sinks.parquet import write_summary, replace_days, write_quarantine, export_result
from firecell.sinks.snapshot import read_snapshot, refresh_snapshot

__all__ = ["BatchTable", "write_summary", "replace_days", "write_quarantine", "export_result", "refresh_snapshot",
           "read_snapshot", "define_summary_table", "recover_partitions", "query_day"]
