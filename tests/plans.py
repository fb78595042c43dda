"""Capture the physical plans of a job, including those of intermediate writes and checkpoints."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import physical_plan

# Operators that process every pair of rows or evaluate a Python UDF row by row.
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame that is written, checkpointed or collected, in any thread."""
    plans = []

    def wrap_action(action):
        def wrapper(df, *args, **kwargs):
            plans.append(physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(wrap_action(DataFrame.write.fget)))
        for method_name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                DataFrame, method_name, wrap_action(getattr(DataFrame, method_name))
            )
        yield plans
