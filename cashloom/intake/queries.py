"""Ingest the uploaded files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cashloom.intake.uploads import ingest
from cashloom.sources.ledger import Ledger
from cashloom.sources.scratch import scratch_folder
from cashloom.sources.store import TableStore


def ingest_upload_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new uploads into the store at ``output`` and return all its typed payment lines."""
    store = TableStore(spark, output or scratch_folder(spark, "intake"))
    ingest(Ledger.from_folder(spark, data_dir)["upload_files"], store)
    return store.read("payment_lines")
