"""Every packaged job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamrelay.plans import archive, checkpoints, delivery, live, metrics, offsets, planning, readings, reconcile, relay, utilization

_MODULES = [relay, reconcile, archive, offsets, checkpoints, metrics, utilization, delivery, readings, planning, live]
_HELPERS = {"archive_topic", "folder_sink", "backfill_by_day", "topic_partitions", "archived_volume"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public ``(spark, folder)`` functions of the plan modules, by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (
                callable(fn)
                and not name.startswith("_")
                and name not in _HELPERS
                and getattr(fn, "__module__", None) == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "folder")
            ):
                found[name] = fn
    return found
