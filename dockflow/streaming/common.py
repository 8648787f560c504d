"""Starting streaming jobs: catch up on what has arrived, or keep running."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
                  every: str | None = None) -> StreamingQuery | None:
    """Process the input with progress kept in ``checkpoint``.

    Without ``every``, process every file that has arrived and stop; the same
    call with the same checkpoint later picks up only files that arrived
    since. With ``every`` (for example ``"1 minute"``), start a continuously
    running query on that processing-time trigger and return it.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    if every:
        return query
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return None
