"""Spark session configuration, and checkpointing to a shared folder so intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Required for correctness: dates use UTC, and duplicate JSON or map keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Larger event batches can fill a Python worker's socket buffers in both directions and deadlock it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "512k",
}

# These affect only performance and cleanup.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shared_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` override them."""
    builder = SparkSession.builder.appName("lineloom")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required and default settings. Jobs call this automatically; readers and operators do not."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    apply_default_settings(spark, DEFAULT_SETTINGS)
    return spark


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function as a job entry point, and configure its session (the first argument) before it runs."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return function(configure_session(spark), *args, **kwargs)

    wrapper.is_job = True
    return wrapper


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if folder is None:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="lineloom-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    return str(
        output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    ).rstrip("/")


def stage(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, to avoid recomputation when the DataFrame is reused."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently using `stage`."""
    return run_concurrently(dfs[0].sparkSession, [partial(stage, df) for df in dfs])


def stage_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` like `stage`, but as a Parquet table so downstream plans have accurate size statistics.

    A checkpoint inherits the size estimate of its source plan, which iterative joins square on each iteration.
    """
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark)}/stage-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
