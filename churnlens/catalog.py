"""The named reports and jobs of the package, by name.

Each entry maps a name to a function ``(spark, source) -> DataFrame``. The
command line (``python -m churnlens``) uses it to run any of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlens import streaming
from churnlens.plans import customers, feed, jobs, models, quality, records, reports, risk

_MODULES = [reports, quality, feed, risk, customers, records, jobs, models]

_STREAMS = {
    "stream_latest_account_state": streaming.stream_latest_account_state,
    "stream_daily_update_counts": streaming.stream_daily_update_counts,
    "stream_balance_drop_alerts": streaming.stream_balance_drop_alerts,
    "stream_joiners_by_month": streaming.stream_joiners_by_month,
}


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, source)`` function of the plan modules and the streams.

    Where a report and a job share a name, the job (which also publishes its
    table) wins.
    """
    found: dict[str, Callable] = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith(("_", "run_")) or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "source"]:
                found[name] = fn
    found.update(_STREAMS)
    return dict(sorted(found.items()))
