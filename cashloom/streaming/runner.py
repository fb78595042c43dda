"""Read tables as streams and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cashloom.session import apply_defaults
from cashloom.sources.exports import require_columns
from cashloom.sources.files import Folder
from cashloom.sources.ledger import table_path
from cashloom.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from cashloom.sources.store import TableStore

# Approximate input limit per micro-batch, to bound reprocessing after a failure during a backlog.
MAX_BATCH_BYTES = 64 * 2**30
# Spark ignores files that are older than the newest file by more than this. Moved files keep their
# modification times, so the limit is effectively disabled.
_MAX_FILE_AGE = "3650000d"

type BatchHandler = Callable[[DataFrame, TableStore], object]


def read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream ``folder/<table>.parquet`` with the table's declared schema, regardless of file age.

    Rejects a table whose files lack required columns. If there are no files yet, the stream waits for them.
    """
    path = table_path(folder, table)
    if (
        Folder(spark, path).holds(".")
        and spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    ):
        actual_columns = [name.lower() for name in spark.read.parquet(path).columns]
        require_columns(actual_columns, REQUIRED_COLUMNS[table], table)
    limits = {"maxBytesPerTrigger": MAX_BATCH_BYTES, "maxFileAge": _MAX_FILE_AGE}
    reader = apply_defaults(spark).readStream.schema(SCHEMAS[table]).options(**limits)
    # A streaming source path must be a directory or a glob; using a glob also supports single-file tables.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for a job's queries to terminate. Stop all of them if one fails or the wait is interrupted."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class Destination:
    """A streaming job's output directory (tables and checkpoints) and trigger interval.

    Without an interval such as ``"1 minute"``, the job processes the available data and stops.
    Restarting it with the same directory resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def store(self, spark: SparkSession) -> TableStore:
        """Open the job's table store at its latest commit."""
        return TableStore(spark, self.folder)

    def maintain(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Run ``handler`` on each micro-batch and commit its store changes together with the batch ID."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            store = self.store(stream.sparkSession)
            if batch_id > store.notes.get("batch_id", -1):
                handler(batch, store)
                store.commit(batch_id=batch_id)
            else:
                # Replay of a batch committed just before shutdown. It must still run to rebuild Spark's state.
                batch.write.format("noop").mode("append").save()

        return (
            self._writer(stream, "store")
            .outputMode(mode)
            .foreachBatch(process_batch)
            .start()
        )

    def upsert(
        self, aggregate: DataFrame, table: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into the store, writing only the keys changed by each micro-batch."""
        return self.maintain(
            aggregate, lambda batch, store: store.upsert(table, batch, keys), "update"
        )

    def append(self, stream: DataFrame, table: str) -> StreamingQuery:
        """Append a stream to the plain Parquet table ``folder/table`` through Spark's exactly-once file sink."""
        return self._writer(stream, table).start(
            f"{self.folder}/{table}", format="parquet"
        )

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/_progress/{name}"
        ).trigger(**trigger)
