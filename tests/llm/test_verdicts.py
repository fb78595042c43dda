import pytest

from cashloom.llm.verdicts import filter_and_deduplicate
from tests.comparing import rows
from tests.llm.corpus import make_df

VERDICTS = [
    (1, True),
    (2, False),
    *[(3, True)] * 3,
    *[(4, False)] * 2,
    (5, None),
    *[(None, False)] * 2,
]


@pytest.mark.parametrize(
    "broadcast_bytes", ["10m", "-1"], ids=["broadcast", "shuffled"]
)
def test_deduplicates_kept_documents_and_preserves_null_ids(
    spark, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    docs_df = make_df(
        spark,
        "text string, doc_id int",
        [(f"text {doc_id}", doc_id) for doc_id, _ in VERDICTS],
    )
    filtered_df = filter_and_deduplicate(
        docs_df, make_df(spark, "doc_id bigint, kept boolean", VERDICTS)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df, "text") == [
        ("text 1",),
        ("text 3",),
        ("text None",),
        ("text None",),
    ]
