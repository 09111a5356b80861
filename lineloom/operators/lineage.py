"""Build job-to-dataset and dataset-to-dataset lineage graphs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    distinct,
    alias_columns,
    non_null_array,
    make_struct,
    union_all,
    with_computed_columns,
)
from lineloom.functions.naming import (
    canonical_dataset,
    dataset_uri,
    is_file_like,
    is_named,
)
from lineloom.operators import graph, scheduling
from lineloom.operators.events import (
    DATASET_KEY,
    EVENT_ORDER,
    JOB,
    ROLES,
    explode_dataset_entries,
)
from lineloom.operators.ordered import get_latest_per_key
from lineloom.operators.runs import find_failing_jobs, run_states
from lineloom.operators.skew import fan_out_join, skew_aware_lookup_join
from lineloom.session import stage, stage_as_table, stage_concurrently

SOURCE_KEY = ("source_namespace", "source_name")
TARGET_KEY = ("target_namespace", "target_name")


def _alias_dataset_columns(prefix: str, struct_name: str | None = None) -> list[Column]:
    """Alias the dataset key columns, optionally read from a struct, as `<prefix>_namespace` and `<prefix>_name`."""
    return [
        F.col(f"{struct_name}.{field}" if struct_name else field).alias(
            f"{prefix}_{field}"
        )
        for field in DATASET_KEY
    ]


def _extract_dataset_ids(role: str) -> Column:
    """Extract the identifiers of an event's input or output datasets without reading their facets."""
    return F.filter(
        F.arrays_zip(
            *alias_columns(namespace=f"{role}s.namespace", name=f"{role}s.name")
        ),
        is_named,
    )


def get_run_datasets(events: DataFrame) -> DataFrame:
    """Return the distinct (`run_id`, `role`, `namespace`, `name`) rows across all events of each run."""
    return (
        explode_dataset_entries(events)
        .select("run_id", "role", *DATASET_KEY)
        .distinct()
    )


def run_records(events: DataFrame) -> DataFrame:
    """Return one record per run with all of its datasets and the latest JSON for each facet.

    Datasets and facets are deduplicated before they are collected, so each appears once in the
    record regardless of how many events repeat it.
    """
    facet_maps = F.array(
        *[
            make_struct(kind=F.lit(column), facets=column)
            for column in ("run_facets", "job_facets")
        ]
    )
    facet_entries = (
        events.select("run_id", *EVENT_ORDER, F.inline(facet_maps))
        .select("*", F.explode("facets"))
        .drop("facets")
    )
    run_attributes = union_all(
        [
            events.groupBy("run_id").count(),
            get_run_datasets(events).withColumnRenamed("role", "kind"),
            get_latest_per_key(facet_entries, ["run_id", "kind", "key"], EVENT_ORDER),
        ]
    )

    def collect_sorted(kind: str, *columns: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("kind") == kind, F.struct(*columns)))
        )

    return run_attributes.groupBy("run_id").agg(
        *alias_columns(
            events=F.sum("count"),
            inputs=collect_sorted("input", *DATASET_KEY),
            outputs=collect_sorted("output", *DATASET_KEY),
            run_facets=F.map_from_entries(collect_sorted("run_facets", "key", "value")),
            job_facets=F.map_from_entries(collect_sorted("job_facets", "key", "value")),
        )
    )


def build_job_edges(entries: DataFrame) -> DataFrame:
    """Aggregate `explode_dataset_entries` rows into one edge per job, role and dataset, with run count and time range."""
    return entries.groupBy(*JOB, "role", *_alias_dataset_columns("dataset")).agg(
        *alias_columns(
            runs=F.count_distinct("run_id"),
            first_seen=F.min("event_time"),
            last_seen=F.max("event_time"),
        )
    )


def get_current_job_edges(events: DataFrame) -> DataFrame:
    """Return each job's current lineage, based on the datasets of its latest run."""
    runs = run_states(events, first_seen=F.min("event_time")).select(
        *JOB, "run_id", F.coalesce("started_at", "first_seen").alias("started_at")
    )
    latest_runs = get_latest_per_key(runs, JOB, ["started_at", "run_id"])
    return skew_aware_lookup_join(
        get_run_datasets(events), latest_runs, ["run_id"]
    ).select(*JOB, "role", *_alias_dataset_columns("dataset"), "run_id", "started_at")


def build_lineage_edges(datasets: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Build an edge from each input to each output of a unit of work. `datasets` must be deduplicated and staged."""
    inputs = datasets.filter(F.col("role") == "input").select(
        *join_keys, *_alias_dataset_columns("source")
    )
    outputs = datasets.filter(F.col("role") == "output").select(
        *join_keys, *_alias_dataset_columns("target")
    )
    return fan_out_join(inputs, outputs, join_keys)


def build_dataset_edges(events: DataFrame) -> DataFrame:
    """Build dataset-to-dataset edges with their run count and the latest event time of those runs."""
    last_seen_by_run = events.groupBy("run_id").agg(
        F.max("event_time").alias("last_seen")
    )
    run_datasets = stage(
        skew_aware_lookup_join(get_run_datasets(events), last_seen_by_run, ["run_id"])
    )
    return (
        build_lineage_edges(run_datasets, ["run_id", "last_seen"])
        .groupBy(*SOURCE_KEY, *TARGET_KEY)
        .agg(*alias_columns(runs=F.count("*"), last_seen=F.max("last_seen")))
    )


def _build_graph_edges(run_datasets: DataFrame) -> DataFrame:
    edges = (
        build_lineage_edges(run_datasets, ["run_id"])
        .select(*SOURCE_KEY, *TARGET_KEY)
        .distinct()
    )
    return edges.select(
        make_struct(namespace="source_namespace", name="source_name").alias("source"),
        make_struct(namespace="target_namespace", name="target_name").alias("target"),
    )


def compute_transitive_closure(events: DataFrame) -> DataFrame:
    """Return every upstream/downstream dataset pair with its shortest path length in `hops`."""
    paths = graph.compute_shortest_paths(
        _build_graph_edges(stage(get_run_datasets(events)))
    )
    return paths.select(
        *_alias_dataset_columns("upstream", "origin"),
        *_alias_dataset_columns("downstream", "node"),
        "hops",
    )


def find_root_sources(events: DataFrame) -> DataFrame:
    """Map each derived dataset to its root sources, which have no other dataset upstream."""
    edges = _build_graph_edges(stage(get_run_datasets(events)))
    edges = stage(edges.filter(F.col("source") != F.col("target")))
    root_sources = edges.select("source").subtract(edges.select("target"))
    reachable = graph.find_reachable_nodes(
        root_sources.select(*alias_columns(origin="source", node="source")), edges
    )
    return reachable.filter(F.col("hops") > 0).select(
        "node.*",
        *_alias_dataset_columns("source", "origin"),
        "hops",
        is_file_like("origin.namespace").alias("file_like"),
    )


def compute_failure_impact(events: DataFrame) -> DataFrame:
    """Return the outputs and all downstream datasets of each job whose latest finished run failed."""
    runs, run_datasets = stage_concurrently(
        run_states(events).select("run_id", *JOB, "state", "ended_at"),
        get_run_datasets(events),
    )
    job_outputs = (
        skew_aware_lookup_join(
            run_datasets.filter(F.col("role") == "output"), runs, ["run_id"]
        )
        .select(*JOB, *DATASET_KEY)
        .distinct()
    )
    start_nodes = skew_aware_lookup_join(
        job_outputs, find_failing_jobs(runs), JOB
    ).select(
        *alias_columns(
            origin=F.struct(*JOB, "failed_run_id"), node=F.struct(*DATASET_KEY)
        )
    )
    return graph.find_reachable_nodes(
        start_nodes, _build_graph_edges(run_datasets)
    ).select(
        "origin.job_namespace",
        "origin.job_name",
        *_alias_dataset_columns("dataset", "node"),
        "hops",
        "origin.failed_run_id",
    )


def with_canonical_names(df: DataFrame) -> DataFrame:
    """Normalize `namespace` and `name` to their canonical form."""
    canonical = with_computed_columns(df, _canonical=canonical_dataset(*DATASET_KEY))
    return canonical.withColumns(
        {field: F.col("_canonical")[field] for field in DATASET_KEY}
    ).drop("_canonical")


def dataset_aliases(events: DataFrame) -> DataFrame:
    """Map each dataset alias to its canonical identifier, with that identifier's alias count in `spellings`."""
    canonical_key = ["canonical_namespace", "canonical_name"]
    distinct_dataset_ids = distinct(
        F.flatten(non_null_array(*map(_extract_dataset_ids, ROLES)))
    )
    event_counts = (
        events.select(F.inline(distinct_dataset_ids))
        .groupBy(*DATASET_KEY)
        .agg(F.count("*").alias("events"))
    )
    aliases = stage(
        with_computed_columns(
            event_counts, canonical=canonical_dataset(*DATASET_KEY)
        ).select(
            *DATASET_KEY, *_alias_dataset_columns("canonical", "canonical"), "events"
        )
    )
    alias_counts = aliases.groupBy(*canonical_key).agg(F.count("*").alias("spellings"))
    return skew_aware_lookup_join(aliases, alias_counts, canonical_key).select(
        *DATASET_KEY,
        *canonical_key,
        dataset_uri(*canonical_key).alias("uri"),
        "events",
        "spellings",
    )


def combine_lineage_edges(**datasets_by_tool: DataFrame) -> DataFrame:
    """Merge several tools' (`unit`, `role`, `namespace`, `name`) rows into one graph with canonical names.

    Each keyword becomes a column that counts that tool's units of work contributing to an edge.
    """
    entries = union_all(
        df.select(
            F.lit(tool).alias("kind"),
            F.col("unit").cast("string"),
            "role",
            *DATASET_KEY,
        )
        for tool, df in datasets_by_tool.items()
    )
    datasets = stage(
        with_canonical_names(entries.dropna(subset=DATASET_KEY)).distinct()
    )
    return (
        build_lineage_edges(datasets, ["kind", "unit"])
        .groupBy(*SOURCE_KEY, *TARGET_KEY)
        .agg(
            *[
                F.count_if(F.col("kind") == tool).alias(tool)
                for tool in datasets_by_tool
            ]
        )
    )


def trace_lineage_from_uris(events: DataFrame, uris: Sequence[str]) -> DataFrame:
    """Return the canonical datasets matching each URI, plus all upstream and downstream datasets with their `hops`.

    Only paths starting at the matched datasets are traversed, in both directions at once.
    """
    requested_uris = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(sorted(set(uris))).cast("array<string>")).alias("uri")
    )
    run_datasets = stage(with_canonical_names(get_run_datasets(events)).distinct())
    matched_datasets = (
        run_datasets.select(*DATASET_KEY, dataset_uri(*DATASET_KEY).alias("uri"))
        .filter(F.col("uri").isin(list(uris)))
        .distinct()
    )
    resolved_uris = stage(requested_uris.join(matched_datasets, "uri", "left"))

    def make_directed_edge(direction: str, start: str, end: str) -> Column:
        source, target = (
            make_struct(direction=F.lit(direction), dataset=dataset)
            for dataset in (start, end)
        )
        return make_struct(source=source, target=target)

    bidirectional_edges = F.array(
        make_directed_edge("downstream", "source", "target"),
        make_directed_edge("upstream", "target", "source"),
    )
    edges = stage(
        _build_graph_edges(run_datasets).select(F.inline(bidirectional_edges))
    )
    # Start at the direct neighbours so the traversal can return to a requested dataset that is part of a cycle.
    neighbours = edges.join(
        resolved_uris, F.col("source.dataset") == F.struct(*DATASET_KEY)
    )
    paths = graph.find_reachable_nodes(
        neighbours.select(*alias_columns(origin="uri", node="target")).distinct(), edges
    )
    reachable = paths.select(
        F.col("origin").alias("uri"),
        "node.direction",
        "node.dataset.*",
        F.col("hops") + 1,
    )
    dataset_exists = F.isnotnull("name")
    origin_columns = alias_columns(
        direction=F.when(dataset_exists, "self").otherwise("unknown"),
        namespace="namespace",
        name="name",
    )
    return (
        resolved_uris.select(
            "uri", *origin_columns, F.when(dataset_exists, 0).alias("hops")
        )
        .fillna("")
        .union(reachable)
    )


def compute_rerun_order(events: DataFrame) -> DataFrame:
    """Compute a topological order for rerunning jobs.

    Return each job's direct upstream job count (`feeders`), its strongly connected component
    and that component's topological level (`wave`).
    """
    job = F.struct(*JOB)
    job_datasets = (
        explode_dataset_entries(events)
        .select(job.alias("job"), "role", *DATASET_KEY)
        .distinct()
    )
    job_datasets = stage(with_canonical_names(job_datasets).distinct())
    writers, readers = (
        job_datasets.filter(F.col("role") == role).select(
            *DATASET_KEY, F.col("job").alias(endpoint)
        )
        for role, endpoint in (("output", "source"), ("input", "target"))
    )
    dependencies = fan_out_join(writers, readers, DATASET_KEY).select(
        "source", "target"
    )
    dependencies = stage_as_table(
        dependencies.filter(F.col("source") != F.col("target")).distinct()
    )

    jobs = (
        events.select(job.alias("node"))
        .distinct()
        .join(
            scheduling.find_strongly_connected_components(dependencies), "node", "left"
        )
    )
    jobs = stage_as_table(jobs.withColumn("group", F.coalesce("group", "node")))
    component_edges = scheduling.with_edge_groups(dependencies, jobs).select(
        *alias_columns(source="source_group", target="target_group")
    )
    levels = scheduling.compute_topological_levels(
        stage_as_table(
            component_edges.filter(F.col("source") != F.col("target")).distinct()
        )
    )
    components = jobs.groupBy("group").agg(
        *alias_columns(least=F.min("node"), group_size=F.count("*"))
    )
    components = components.join(
        levels.withColumnRenamed("node", "group"), "group", "left"
    )
    jobs_with_in_degree = jobs.join(
        dependencies.groupBy(F.col("target").alias("node")).count(), "node", "left"
    )
    return skew_aware_lookup_join(jobs_with_in_degree, components, ["group"]).select(
        "node.*",
        *alias_columns(
            feeders=F.zeroifnull("count"),
            group_namespace="least.job_namespace",
            group_name="least.job_name",
        ),
        "group_size",
        F.zeroifnull("wave").alias("wave"),
    )
