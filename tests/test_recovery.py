"""Test that a job or stream restarted after failing between writes matches an uninterrupted run."""

from contextlib import contextmanager
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import assert_true, col, lit

from cuadre.jobs import partitioned, partitioned_sql
from cuadre.jobs.transfers import job_transfer_intake, job_transfer_saga
from cuadre.sinks.tables import KeyedLog, Table
from cuadre.storage import Folder, shared_folder
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture
def area(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@contextmanager
def stopped_before_publishing(name: str):
    """Inject and expect a failure between writing and publishing the folder whose path contains ``name``."""
    original_move_to = Folder.move_to

    def failing_move_to(staging: Folder, target: Folder) -> None:
        if name in target.path:
            raise OSError("outage made up for the test")
        original_move_to(staging, target)

    with patch.object(Folder, "move_to", failing_move_to), pytest.raises(
        Exception, match="outage made up"
    ):
        yield


def test_restart_reloads_only_incomplete_partitions(spark, odd_dir, area):
    with stopped_before_publishing("archivo_cuentas/particion1/terminada"):
        partitioned.job_partitioned_load(spark, odd_dir, area.path)
    assert_matches_sql(
        partitioned.job_partitioned_load(spark, odd_dir, area.path),
        partitioned_sql.RANGE_COUNTS,
        odd_dir,
    )
    assert [
        len((area / f"archivo_cuentas/particion{n}/escritas").names()) for n in range(3)
    ] == [1, 2, 1]


def test_failed_write_preserves_previous_table_version(spark, area):
    table = Table(area, "id bigint")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made up"):
        table.replace(
            spark.range(100).filter(
                assert_true(col("id") < 99, "fault made up for the test").isNull()
            )
        )
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_counters_are_correct_after_batch_replay_and_compaction(spark, area):
    counters = KeyedLog(area, "id bigint, n bigint", ["id"], compact_every=2)
    counters.start_from(spark.range(1).withColumn("n", lit(10)))
    for batch_id in (0, 1, 1, 2):
        counters.add(
            batch_id, spark.range(batch_id, batch_id + 2).withColumn("n", lit(1))
        )
    assert counters.snapshots.batches() == [-1, 1]
    assert_rows(counters.read(), [(0, 11), (1, 2), (2, 2), (3, 1)])
    assert_rows(counters.read(before=1), [(0, 11), (1, 1)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
