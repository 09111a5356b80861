"""Tests for Spark session configuration and the storage location of intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lineloom import session
from lineloom.jobs import all_jobs
from lineloom.sources.tables import read_table


def mock_cluster_session(conf: dict) -> Mock:
    spark = Mock(conf=conf)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs://cluster/shared"})
    assert session.resolve_output_folder(spark, None).startswith(
        "hdfs://cluster/shared/output-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs://cluster/shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_cluster_session({}))


def test_stage_checkpoints_to_shared_dir(spark):
    shared_dir = Path(session.get_shared_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    staged_df = session.stage(spark.range(3))
    assert set(shared_dir.rglob("rdd-*")) - existing_checkpoints
    assert staged_df.count() == 3


def test_configure_session_preserves_tuning_overrides(spark, settings):
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert (
        session.configure_session(spark).conf.get(
            "spark.sql.adaptive.forceOptimizeSkewedJoin"
        )
        == "false"
    )


def test_jobs_configure_session_but_readers_do_not(spark, sample_dir):
    new_session = spark.newSession()
    timezone_key = "spark.sql.session.timeZone"
    new_session.conf.set(timezone_key, "Asia/Tokyo")
    read_table(new_session, sample_dir, "run_events")
    assert new_session.conf.get(timezone_key) == "Asia/Tokyo"
    all_jobs()["run_state"](new_session, sample_dir)
    assert new_session.conf.get(timezone_key) == "UTC"


def test_arrow_batches_of_wide_rows_fit_socket_buffer(spark):
    @F.arrow_udf("long")
    def get_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch))

    wide_df = (
        session.configure_session(spark)
        .range(2000, numPartitions=1)
        .select(F.lpad("id", 3000, "x").alias("text"))
    )
    assert wide_df.select(F.max(get_batch_bytes("text"))).first()[0] < 2**20
