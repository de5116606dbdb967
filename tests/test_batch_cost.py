"""Micro-batch cost tests: balances are read once, and messages are not shuffled for unnecessary deduplication."""

import pytest
from pyspark.sql.functions import col

from cuadre.sinks.tables import BatchLog
from cuadre.sources.messages import decode
from cuadre.sources.tables import read_table
from cuadre.storage import Folder
from cuadre.streaming.runner import catch_up, lookup_consumer, running
from tests.comparing import assert_rows
from tests.test_scaling import get_physical_plan


@pytest.fixture
def area(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "area"))


def feed(consumer, topic: BatchLog, *batches: list) -> None:
    with running(topic.spark, [consumer]) as queries:
        for rows in batches:
            topic.append_next(topic.spark.createDataFrame(rows, topic.schema))
            catch_up(*queries)


def test_batch_skips_join_when_state_lookup_is_empty(area):
    topic = BatchLog(area / "topic", "id bigint")
    state_log = BatchLog(area / "memory", "id bigint")
    has_join_by_batch = []

    def append_new_rows(batch_id, batch_df, existing_df):
        new_df = batch_df.join(existing_df, "id", "left_anti")
        has_join_by_batch.append("Join" in get_physical_plan(new_df))
        state_log.append(batch_id, new_df)

    consumer = lookup_consumer(
        topic.stream(), col("id"), state_log.stream(), area, append_new_rows
    )
    feed(consumer, topic, [(1,), (2,)], [(2,), (3,)])
    assert_rows(state_log.read(), [(1,), (2,), (3,)])
    assert has_join_by_batch == [False, True]
