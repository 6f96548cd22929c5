"""Starting a stream with a trigger, and waiting for its end."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run(writer: DataStreamWriter, trigger: str | None) -> StreamingQuery:
    """Start with all input that is there (the default), in one batch (``once``), or at intervals such as ``1 minute``."""
    if trigger in (None, "availableNow"):
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    """Wait for the end of the stream if asked to, and raise what ended it."""
    if wait:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query
