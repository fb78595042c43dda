"""Apply per-id keep/drop verdicts to documents while shuffling as little text as possible."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import named_columns, quoted
from cashloom.sources.scratch import save


def filter_and_deduplicate(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return all columns of the kept documents, deduplicated by ``doc_id``. Rows with a null id are always kept.

    ``verdicts`` (doc_id, kept) must have one row per row of ``docs``. Only the dropped or duplicated ids are
    joined to the documents, so the joins shuffle the texts only if that list is too large to broadcast.
    """
    verdicts_by_id = (
        verdicts.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named_columns(kept="any(kept)", rows="count(*)"))
    )
    dropped_or_duplicated = save(verdicts_by_id.filter("kept IS NOT TRUE OR rows > 1"))
    unique_docs = docs.join(
        dropped_or_duplicated.select("doc_id"), "doc_id", "left_anti"
    )
    duplicate_docs = docs.join(
        dropped_or_duplicated.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id"])).select(
        *map(quoted, docs.columns)
    )
