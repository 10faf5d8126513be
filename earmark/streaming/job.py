"""A checkpointed streaming job that writes micro-batches to a target table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earmark.session import session_settings
from earmark.sources.table import Table


@dataclass(frozen=True)
class StreamJob:
    """Applies each micro-batch of ``stream`` to ``table`` by calling ``apply``.

    The checkpoint is stored in the table's location, under ``name``, so a new job for the
    same table resumes where the last one stopped. Spark may replay the last batch after a
    crash; every ``apply`` in this package is idempotent. The query starts with the Spark
    ``settings`` applied, and the caller's session settings are restored afterwards.
    """

    name: str
    stream: DataFrame
    mode: str
    apply: Callable[[DataFrame], object]
    table: Table
    settings: Mapping[str, str | int] = field(default_factory=dict)

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering every ``interval`` until it is stopped."""
        with session_settings(self.stream.sparkSession, self.settings):
            return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        with session_settings(self.stream.sparkSession, self.settings):
            self._writer().trigger(availableNow=True).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.outputMode(self.mode)
            .option(
                "checkpointLocation", f"{self.table.location}/checkpoints/{self.name}"
            )
            .foreachBatch(lambda batch, _batch_id: self.apply(batch))
        )
