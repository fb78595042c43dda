"""Run trial postings against working copies of the ledger in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cashloom.functions.expressions import named_columns
from cashloom.posting.balances import apply_payments
from cashloom.posting.post import PostingMode, post_plan
from cashloom.posting.resume import RESUMED_TABLES, resume_posting
from cashloom.posting.uploads import RESULT_COLUMNS, post_uploads
from cashloom.posting.working_copy import open_working_copy
from cashloom.sources.ledger import Ledger
from cashloom.sources.scratch import scratch_folder


def resume_plan_posting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the saved headers and lines missing from the working copy at ``output`` and return each row's outcome."""
    ledger = Ledger.from_folder(spark, data_dir)
    working_copy = open_working_copy(
        ledger, output or scratch_folder(spark, "ledger"), tuple(RESUMED_TABLES)
    )
    return resume_posting(ledger["plan_rows"], working_copy)
