"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


class StreamTimeout(RuntimeError):
    """An ``availableNow`` query did not finish in time."""


def await_drained(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Block until an ``availableNow`` query has processed everything and stopped, however long that takes.

    With ``timeout_s`` the query is stopped after that time and the call fails.
    """
    if timeout_s is None:
        query.awaitTermination()
    finished = timeout_s is None or query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise StreamTimeout(f"query {query.name or query.id} did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query


DRAIN = {"availableNow": True}
