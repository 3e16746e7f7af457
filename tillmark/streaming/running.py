"""Start streaming queries with a checkpoint location and a trigger."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillmark.sources import files


def start(
    writer: DataStreamWriter, output: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``output`` and resumes from there.

    The query polls for new files every ``trigger_interval``, such as ``"1 minute"``. Without an
    interval, it processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = files.join_path(output, "progress")
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
