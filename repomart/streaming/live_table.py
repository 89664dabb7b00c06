"""Base class and helpers for streaming tables: query startup and exactly-once micro-batch processing."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from repomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class LiveTable(ABC):
    """A materialized table that is updated incrementally from a stream.

    State is kept in merge tables rather than in Spark's state store. Each micro-batch can therefore be aggregated
    with regular batch operators, which handle hot keys, and the state can be queried like any other table.
    Batch ``n`` writes version ``n + 1`` of every table and reads only version ``n``. This makes retries idempotent:
    a batch replayed after a failure rewrites the same version, so no data is lost or duplicated.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream. Only operations applied here can be pushed down to the source scan."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply a batch to advance the stored tables from ``version - 1`` to ``version``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Run from the last checkpoint, at an interval like ``1 minute`` or until all available data is processed."""
        writer = build_stream_writer(
            self.prepare(stream), self.warehouse.progress_path(self.name), every
        )
        return [writer.foreachBatch(self._take).start()]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        await_all(self.start(stream))
        return self.read()

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch, batch_id + 1)
        logger.info("%s: now at version %d", self.name, batch_id + 1)


def build_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with a processing-time trigger, or an available-now trigger if no interval is given."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def await_all(queries: list[StreamingQuery], poll_seconds: int = 5) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(poll_seconds) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Partitions lost with an executor are recomputed from the batch's files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
