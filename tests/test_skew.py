"""Test jobs on skewed data with cluster-like settings: no auto-broadcast, AQE skew splitting and many partitions."""

import pytest

from cashloom.catalogue import all_queries
from tests.comparing import physical_plan
from tests.concurrency import prefetch_results
from tests.messy import write_skewed_copy
from tests.sessions import configured

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("skewed")
    write_skewed_copy(f"{data_root}/sf0.01", data_dir)
    with configured(spark, SKEW_JOIN_CONF):
        yield str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, skewed_dir):
    yield from prefetch_results(
        request, lambda name: all_queries()[name](spark, skewed_dir).toArrow()
    )


def test_line_validation_uses_skew_join_for_large_receipt(spark, skewed_dir):
    result_df = all_queries()["validate_receipt_lines"](spark, skewed_dir)
    result_df.toArrow()
    assert "skew=true" in physical_plan(result_df)
