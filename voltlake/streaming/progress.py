"""Per-batch progress logging for streaming queries."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

log = logging.getLogger(__name__)


def _format_progress(progress: StreamingQueryProgress) -> str:
    state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
    dropped_groups = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    return (
        f"{progress.name}, batch {progress.batchId}: {progress.numInputRows} rows in "
        f"{progress.batchDuration} ms, {state_rows} rows of state, {dropped_groups} late groups dropped"
    )


class ProgressLogger(StreamingQueryListener):
    """Logs throughput, state size and dropped late data for each micro-batch."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("stream %s started: %s", event.id, event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        log.info("%s", _format_progress(event.progress))

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        log.debug("stream %s is waiting for input", event.id)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("stream %s ended: %s", event.id, event.exception or "without error")
