"""Test that final streaming results match a batch computation over the same input."""

import pytest
from cuadre.sinks.tables import BatchLog
from cuadre.sources.messages import decode
from cuadre.sources.tables import read_table
from cuadre.storage import work_area
from cuadre.streaming import monitors, monitors_sql
from cuadre.streaming.runner import catch_up, deduplicating_consumer, running
from tests.comparing import assert_matches_sql, assert_rows


def test_calls_within_watermark_match_batch_result(spark, odd_dir):
    windows_df = monitors.stream_service_health(spark, odd_dir, lateness="3 days")
    assert_matches_sql(windows_df, monitors_sql.HEALTH_WINDOWS, odd_dir)


def test_deduplicates_across_micro_batches(spark):
    area = work_area(spark, None, "test")
    source = BatchLog(area / "arriving", "id bigint")
    sink = BatchLog(area / "distinct", "id bigint")
    with running(
        spark, [deduplicating_consumer(source.stream(), area, sink.append)]
    ) as queries:
        for num_ids in (2, 4):
            source.append_next(spark.range(num_ids).union(spark.range(num_ids)))
            catch_up(*queries)
    assert_rows(sink.scan([0, 1]), [(0, 0), (1, 0), (2, 1), (3, 1)])
