"""Test that retrying a failed task does not duplicate table rows or inflate rule counts."""

import pytest
from pyspark import TaskContext

from tests.support import values
from tillhouse.operators.rules import Rule
from tillhouse.quality.counts import rule_totals

RULES = [Rule("even", "id % 2 = 0", "drop"), Rule("small", "id < 100")]


@pytest.mark.parametrize("appended", [False, True])
def test_retried_task_writes_and_counts_rows_exactly_once(spark, lake, appended):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("a failure made up for the test")

    df = spark.range(1000, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    if appended:
        lake.append("silver", "numbers", df, 1, RULES)
    else:
        lake.replace("silver", "numbers", df, RULES)
    assert values(lake.read("silver", "numbers"), "id") == list(range(0, 1000, 2))
    assert values(
        rule_totals(lake, "silver"), "rule", "passed_records", "failed_records"
    ) == [
        ("even", 500, 500),
        ("small", 100, 900),
    ]
