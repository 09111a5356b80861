"""An example Spark job whose writes emit lineage events."""

import contextlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns
from lineloom.functions.documents import json_root
from lineloom.operators.events import explode_dataset_entries
from lineloom.session import job, resolve_output_folder
from lineloom.sinks.tracing import ParentRun, LineageTracer
from lineloom.sources.tables import read_table, get_table_path

_JOB_NAME = "order_segments"


@job
def capture_write_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run four writes through a `LineageTracer` and return the datasets reported for each.

    Reads `orders` and `customer`. Each run writes `open_orders`, `segment_orders` and its events to a new
    subfolder. The job does not declare its inputs. The last write intentionally fails because the target
    exists, to show how failures are reported.
    """
    run = ParentRun(str(uuid.uuid4()), "default", _JOB_NAME)
    folder = f"{resolve_output_folder(spark, output_dir)}/run-{run.run_id}"
    tracer = LineageTracer(get_table_path(folder, "run_events"), run.namespace, run)
    open_orders_path = f"{folder}/open_orders"
    segment_orders_path = f"{folder}/segment_orders"
    orders, customers = (
        read_table(spark, data_dir, name) for name in ("orders", "customer")
    )

    tracer.write(
        orders.filter(F.col("o_orderstatus") == "O"),
        open_orders_path,
        f"{_JOB_NAME}.step_1",
        "overwrite",
    )
    tracer.write(
        orders.filter(F.col("o_orderstatus") == "P"),
        open_orders_path,
        f"{_JOB_NAME}.step_2",
        "append",
    )
    customer_orders = spark.read.parquet(open_orders_path).join(
        customers, F.col("o_custkey") == F.col("c_custkey")
    )
    segment_counts = customer_orders.groupBy("c_mktsegment").agg(
        F.count("*").alias("order_count")
    )
    tracer.write(
        segment_counts, segment_orders_path, f"{_JOB_NAME}.step_3", "overwrite"
    )
    with contextlib.suppress(AnalysisException):
        tracer.write(customers, segment_orders_path, f"{_JOB_NAME}.step_4", "error")

    terminal_events = read_table(spark, folder, "run_events").filter(
        F.col("event_type") != "START"
    )
    fields = json_root(F.col("facets")["schema"])["fields"].read(
        "array<struct<name:string>>"
    )
    return explode_dataset_entries(
        terminal_events, facets=True, role_facets=True
    ).select(
        *alias_columns(
            step=F.substring_index("job_name", "_", -1).cast("int"),
            role="role",
            dataset=F.regexp_replace("name", r"(?s).*/|\.parquet\z", ""),
            event_type="event_type",
            fields=F.array_join(fields["name"], ","),
            lifecycle=json_root(F.col("facets")["lifecycleStateChange"])[
                "lifecycleStateChange"
            ].text,
            row_count=json_root(F.col("role_facets")["outputStatistics"])[
                "rowCount"
            ].whole,
        )
    )
