"""Test each deterministic query against an independent reference implementation in DuckDB SQL."""

import pytest

from cashloom.catalogue import all_queries
from cashloom.sources.scratch import materialize, save
from cashloom.specs import load_specifications
from tests.comparing import run_sql
from tests.concurrency import prefetch_results
from tests.plans import recorded_plans

QUERIES = all_queries()
SPECIFICATIONS = load_specifications()


@pytest.fixture(scope="module")
def plans():
    """Yield the execution plans of all query steps run so far."""
    with recorded_plans() as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def outcomes(request, spark, messy_dir, plans):
    def run_query_and_reference(name: str) -> tuple:
        return QUERIES[name](spark, messy_dir).toArrow(), run_sql(
            SPECIFICATIONS[name], messy_dir
        )

    yield from prefetch_results(request, run_query_and_reference)


def test_records_execution_plans_for_writes_and_checkpoints(spark):
    pairs_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    with recorded_plans() as captured_plans:
        save(pairs_df), materialize(pairs_df)
    assert sum("NestedLoopJoin" in plan for plan in captured_plans) == 2
