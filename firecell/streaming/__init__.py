"""Structured Streaming jobs: regional summaries, alerts, the delivery ledger, raw archive,
running day summaries, batch diagnostics, refresh on file arrival and the served snapshot."""

from firecell.streaming.alert_job import alert_changes, current_alerts, run_alert_stream
from firecell.streaming.archive_job import run_raw_archive
from firecell.streaming.arrival_job import refresh_on_arrival, run_refresh_stream
from firecell.streaming.common import dedup_records, start
from firecell.streaming.conditions_job import current_conditions, run_conditions_stream
from firecell.streaming.day_state import current_day_summary, run_day_summary_stream
from firecell.streaming.ledger import DeliveryLedger, run_delivery_ledger
from firecell.streaming.profile_job import run_batch_profile_stream
from firecell.streaming.snapshot_job import run_snapshot_stream
from firecell.streaming.summary_job import SummaryBatchWriter, run_agent_summary_stream, run_summary_stream

__all__ = ["DeliveryLedger", "SummaryBatchWriter", "alert_changes", "current_alerts", "current_conditions", "current_day_summary",
           "dedup_records", "refresh_on_arrival", "run_agent_summary_stream", "run_alert_stream",
           "run_batch_profile_stream", "run_conditions_stream", "run_day_summary_stream", "run_delivery_ledger", "run_raw_archive",
           "run_refresh_stream", "run_snapshot_stream", "run_summary_stream", "start"]
