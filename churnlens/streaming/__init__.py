"""Structured Streaming versions of the change-feed and joiner jobs.

Each job reads its table as a stream of Parquet files, keeps progress and
operator state in a checkpoint folder, and writes results through
``foreachBatch`` into a versioned table keyed by the micro-batch id (each
micro-batch is staged once as Parquet, so its stateful work is not repeated
by the upsert). A
restarted query resumes from its checkpoint; a replayed micro-batch rewrites
the same version, so no record is applied twice.
"""

from churnlens.streaming.feeds import (
    StreamRun,
    run_stream_balance_drop_alerts,
    run_stream_daily_update_counts,
    run_stream_joiners_by_month,
    run_stream_latest_account_state,
    stream_balance_drop_alerts,
    stream_daily_update_counts,
    stream_joiners_by_month,
    stream_latest_account_state,
)

__all__ = [
    "StreamRun",
    "run_stream_balance_drop_alerts",
    "run_stream_daily_update_counts",
    "run_stream_joiners_by_month",
    "run_stream_latest_account_state",
    "stream_balance_drop_alerts",
    "stream_daily_update_counts",
    "stream_joiners_by_month",
    "stream_latest_account_state",
]
