from cashloom.llm.batches import BATCH_BYTES, map_slices
from tests.comparing import rows


def test_batch_size_is_bounded_without_truncating_long_texts(spark):
    texts_df = spark.range(400, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_stats_df = map_slices(
        texts_df,
        lambda batch: {
            "bytes": [batch.nbytes],
            "characters": [sum(map(len, batch["text"].tolist()))],
        },
        "bytes bigint, characters bigint",
        slice_bytes=100 * BATCH_BYTES,
    )
    assert rows(
        batch_stats_df, "sum(characters)", f"max(bytes) < 1.1 * {BATCH_BYTES}"
    ) == [(40_000_000, True)]
