"""Expose each raw source of a data platform as input and output datasets or as complete run events."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    ColumnOrName,
    alias_columns,
    make_struct,
    union_all,
)
from lineloom.operators.events import ROLES
from lineloom.session import stage, stage_concurrently
from lineloom.sources import (
    build_artifacts,
    build_runs,
    commands,
    extractors,
    inbox,
    scheduler,
    tasks,
    validations,
    warehouse,
)
from lineloom.sources.command_rules import CommandRule
from lineloom.sources.extractors import ExtractorRegistry
from lineloom.sources.tables import read_table, spread


@dataclass(frozen=True)
class Platform:
    """Reader for the source tables in `data_dir`, with support for custom extractors and command rules.

    The `*_datasets` methods return (`unit` of work, `role`, `namespace`, `name`), and the `*_events`
    methods return at least the `EVENT_COLUMNS`.
    """

    spark: SparkSession
    data_dir: str
    task_extractors: ExtractorRegistry = field(default_factory=ExtractorRegistry)
    extra_rules: Sequence[CommandRule] = ()

    def table(self, name: str) -> DataFrame:
        """Read a source table by name."""
        return read_table(self.spark, self.data_dir, name)

    def task_datasets(self) -> DataFrame:
        """Return the catalogued tables referenced by each SQL task."""
        parsed = extractors.parse_sql_tasks(
            spread(self.table("task_instances"), "instance_id")
        )
        return _to_unit_datasets(
            extractors.extract_sql_lineage(parsed, self.table("db_columns")),
            "instance_id",
        )

    def warehouse_datasets(self) -> DataFrame:
        """Return the tables referenced by each finished warehouse job."""
        jobs = warehouse.get_latest_jobs(
            self.table("warehouse_jobs"), *warehouse.LINEAGE_COLUMNS
        )
        return _to_unit_datasets(warehouse.mentions(jobs), "job_id")

    def execution_datasets(self) -> DataFrame:
        """Return the datasets referenced by each engine execution plan."""
        return _to_unit_datasets(
            commands.node_datasets(self.table("command_log"), self.extra_rules),
            "execution_id",
        )

    def model_datasets(self) -> DataFrame:
        """Return each executed model and its upstream datasets."""
        endpoints = F.array(
            *[
                make_struct(role=F.lit(role), dataset_name=f"{role}_name")
                for role in ROLES
            ]
        )
        edges = build_runs.model_edges(build_artifacts.nodes(self._checked_builds()))
        return _to_unit_datasets(
            edges.select("*", F.inline(endpoints)),
            F.to_json(F.array(*build_artifacts.NODE_KEY)),
        )

    def inbox_events(self) -> DataFrame:
        """Return the valid events received by the gateway."""
        return inbox.get_accepted_events(
            inbox.validate_payloads(spread(self.table("event_inbox"), "inbox_id"))
        )

    def scheduler_events(self) -> DataFrame:
        """Return events for the orchestrator's runs and steps."""
        return scheduler.as_events(
            scheduler.with_attempts(
                scheduler.get_valid_records(self.table("scheduler_log"))
            )
        )

    def task_events(self) -> DataFrame:
        """Return end events for finished tasks and unsent start events for unfinished ones, with extracted metadata."""
        instances = self.table("task_instances")
        registered_runs, jobs = stage_concurrently(
            tasks.get_registered_runs(self.table("run_events")),
            warehouse.get_latest_jobs(
                self.table("warehouse_jobs"), *warehouse.LINEAGE_COLUMNS
            ),
        )
        start_events = tasks.build_start_events(instances.filter(F.isnull("end_date")))
        unregistered_starts = start_events.join(
            registered_runs, ["job_name", "parent_run_id"], "anti"
        )
        events = union_all(
            [tasks.build_end_events(instances, registered_runs), unregistered_starts]
        )
        return tasks.with_metadata(
            events,
            self.task_extractors.metadata(instances, jobs, self.table("db_columns")),
        )

    def warehouse_events(self) -> DataFrame:
        """Return events for warehouse jobs not launched by a task. Other jobs are reported in their task's run."""
        task_job_ids = (
            extractors.extract_warehouse_job_ids(self.table("task_instances"))
            .select("job_id")
            .distinct()
        )
        jobs = stage(
            warehouse.get_latest_jobs(self.table("warehouse_jobs")).join(
                task_job_ids, "job_id", "anti"
            )
        )
        return warehouse.as_events(jobs, self.table("db_columns"))

    def build_events(self) -> DataFrame:
        """Return events for build invocations and their models and tests."""
        return build_runs.build_all_events(self._checked_builds())

    def validation_events(self) -> DataFrame:
        """Return one event for each run of a data quality suite."""
        parsed = validations.with_datasets(
            validations.with_parsed_results(self.table("validation_results"))
        )
        return validations.as_events(stage(parsed), self.table("db_columns"))

    def execution_events(self) -> DataFrame:
        """Return events for the engine's executions."""
        return commands.as_events(
            self.table("command_log"),
            self.table("stage_metrics"),
            extra_rules=self.extra_rules,
        )

    def _checked_builds(self) -> DataFrame:
        return stage(
            build_artifacts.parse_invocations(
                spread(self.table("build_artifacts"), "invocation_id")
            )
        )


def _to_unit_datasets(datasets: DataFrame, unit: ColumnOrName) -> DataFrame:
    return datasets.select(
        "role",
        *alias_columns(unit=unit, namespace="dataset_namespace", name="dataset_name"),
    )
