"""Write a DataFrame and emit lineage events derived from its query plan."""

import contextlib
import logging
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.functions import facets
from lineloom.functions.columns import alias_columns, make_struct
from lineloom.functions.naming import location_dataset
from lineloom.sinks.files import qualify_path

logger = logging.getLogger(__name__)

# Logical plan leaf nodes that do not read stored data.
_SOURCELESS_PLAN_NODES = ("LocalRelation", "Range", "OneRowRelation", "CTERelationRef")


class ParentRun(NamedTuple):
    """The run that launched the traced job, such as a scheduler's task."""

    run_id: str
    namespace: str
    job_name: str


class _Lineage(NamedTuple):
    inputs: dict[str, StructType]
    unknown_leaves: list[str]
    target: str
    overwrites: bool


@dataclass(frozen=True)
class LineageTracer:
    """Writes DataFrames, appending a START and a terminal event per write to the event table at `events_path`."""

    events_path: str
    namespace: str = "default"
    parent: ParentRun | None = None

    def write(
        self, df: DataFrame, path: str, job_name: str, mode: str = "error", **options
    ) -> None:
        """Save `df` using `DataFrameWriter.save` with the given options.

        Write errors emit a FAIL event and are re-raised. Lineage reporting errors are only logged.
        """
        run_id = str(uuid.uuid4())
        lineage = None
        observation = Observation()
        with _suppress_lineage_errors():
            inputs, unknown_leaves = _extract_query_sources(df)
            lineage = _Lineage(
                inputs,
                unknown_leaves,
                qualify_path(df.sparkSession, path),
                mode.lower() == "overwrite",
            )
        with _suppress_lineage_errors():
            self._report(df, lineage, run_id, job_name, "START")
        try:
            df.observe(observation, F.count("*").alias("rows")).write.save(
                path, mode=mode, **options
            )
        except Exception as error:
            with _suppress_lineage_errors():
                self._report(df, lineage, run_id, job_name, "FAIL", error=str(error))
            raise
        with _suppress_lineage_errors():
            # An ignored write runs no query, so no row count is observed.
            row_count = None if mode.lower() == "ignore" else observation.get["rows"]
            self._report(df, lineage, run_id, job_name, "COMPLETE", row_count=row_count)

    def _report(
        self,
        df: DataFrame,
        lineage: _Lineage | None,
        run_id: str,
        job_name: str,
        event_type: str,
        error: str | None = None,
        row_count: int | None = None,
    ) -> None:
        spark = df.sparkSession
        run_facets = {
            "spark_version": make_struct(**{"spark-version": F.lit(spark.version)})
        }
        if self.parent:
            run_facets["parent"] = facets.parent(*map(F.lit, self.parent))
        if error is not None:
            run_facets["spark.exception"] = make_struct(message=F.lit(error))
        if lineage and lineage.unknown_leaves:
            leaves = [
                facets.unknown_node(F.lit(name)) for name in lineage.unknown_leaves
            ]
            run_facets["spark_unknown"] = make_struct(inputs=F.array(*leaves))
        datasets = (
            _build_dataset_columns(lineage, df.schema, row_count) if lineage else {}
        )

        now_micros = time.time_ns() // 1000
        header = (
            event_type,
            F.timestamp_micros(F.lit(now_micros)),
            run_id,
            self.namespace,
            job_name,
        )
        event_df = spark.range(1, numPartitions=1).withColumns(
            dict(zip(facets.HEADER_COLUMNS, map(F.lit, header)))
        )
        ingestion_columns = alias_columns(
            event_id=F.lit(now_micros), received_at="event_time"
        )
        event_columns = facets.event_columns(
            "tracer", run_facets=facets.facet_map(run_facets), **datasets
        )
        event_df.select(*ingestion_columns, *event_columns).write.mode(
            "append"
        ).parquet(self.events_path)


@contextlib.contextmanager
def _suppress_lineage_errors() -> Iterator[None]:
    try:
        yield
    except Exception:
        logger.warning("lineage could not be reported", exc_info=True)


def _build_dataset_columns(
    lineage: _Lineage, output_schema: StructType, row_count: int | None
) -> dict[str, Column]:
    def build_entry(
        location: str, schema: StructType, extra_facets: dict, role_facets: dict
    ) -> Column:
        dataset = location_dataset(F.lit(location))
        fields = F.array(
            *[
                make_struct(
                    name=F.lit(field.name), type=F.lit(field.dataType.typeName())
                )
                for field in schema
            ]
        )
        dataset_facets = {
            "schema": facets.schema(fields),
            "dataSource": facets.data_source(dataset["namespace"]),
            **extra_facets,
        }
        return facets.dataset_entry(
            dataset["namespace"], dataset["name"], dataset_facets, role_facets
        )

    lifecycle_facets = (
        {"lifecycleStateChange": make_struct(lifecycleStateChange=F.lit("OVERWRITE"))}
        if lineage.overwrites
        else {}
    )
    output_facets = (
        {}
        if row_count is None
        else {"outputStatistics": make_struct(rowCount=F.lit(row_count))}
    )
    return {
        "inputs": F.array(
            *[
                build_entry(location, schema, {}, {})
                for location, schema in lineage.inputs.items()
            ]
        ),
        "outputs": F.array(
            build_entry(lineage.target, output_schema, lifecycle_facets, output_facets)
        ),
    }


def _extract_query_sources(df: DataFrame) -> tuple[dict[str, StructType], list[str]]:
    """Return a query's input locations with their full schemas, and the class names of unrecognized leaf nodes.

    Uses the analyzed plan, since caching and pruning hide sources in the optimized plan.
    """
    plan = df._jdf.queryExecution().analyzed()
    inputs = {}
    unknown_leaves = []
    for leaf in (
        leaf
        for tree in [plan, *_scala_seq_to_list(plan.subqueriesAll())]
        for leaf in _scala_seq_to_list(tree.collectLeaves())
    ):
        if (locations := _get_leaf_locations(leaf)) is not None:
            inputs |= dict.fromkeys(
                locations, StructType.fromDDL(leaf.schema().toDDL())
            )
        elif leaf.nodeName() not in _SOURCELESS_PLAN_NODES:
            unknown_leaves.append(leaf.nodeName())
    return inputs, unknown_leaves


def _get_leaf_locations(leaf) -> list[str] | None:
    if leaf.nodeName() == "HiveTableRelation":
        return [leaf.tableMeta().location().toString()]
    if (
        leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    ):
        return [
            root.toString()
            for root in _scala_seq_to_list(leaf.relation().location().rootPaths())
        ]
    return None


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
