"""Test that retrying tasks that fail after producing output does not change the results."""

import pytest
from pyspark import TaskContext
from airseries.plans import sql
from airseries.sources import snapshot
from airseries.sources.warehouse import Layout
from tests.frames import column


@pytest.fixture(autouse=True)
def require_retries(spark):
    if "," not in spark.sparkContext.master:
        pytest.skip("The session was started elsewhere and does not retry tasks")


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_retried_write_stores_each_row_exactly_once(spark, warehouse):
    numbers_table = warehouse.table(Layout("numbers", "id bigint"))
    numbers_table.write(fail_first_task_attempt(spark.range(50_000, numPartitions=2)))
    assert column(numbers_table.read(), "id", ["id"]) == list(range(50_000))
