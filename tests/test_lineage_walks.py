"""Test dataset lineage lookup by URI and job rerun ordering."""

import random

from lineloom.operators import graph
from lineloom.plans import lineage_graph
from tests import brute_force
from tests.builders import dataset, event
from tests.compare import assert_rows_equal


def job(name: str, reads: str, writes: str) -> dict:
    inputs, outputs = (
        [dataset(table) for table in table_names.split()]
        for table_names in (reads, writes)
    )
    return event(name, "COMPLETE", 0, name, inputs=inputs, outputs=outputs)


def test_lineage_resolves_dataset_aliases_and_handles_cycles(tables):
    load_event = event(
        "load",
        "START",
        0,
        inputs=[dataset("s3://lake/raw/", "lake")],
        outputs=[dataset("a")],
    )
    tables.add(
        "run_events",
        [
            load_event,
            job("there", "a", "b"),
            job("back", "b", "a c"),
            job("idle", "alone", ""),
        ],
    )
    lineage_df = tables.run(
        lineage_graph.dataset_lineage_by_uri,
        uris=["db:a", "db:a", "s3://lake/raw", "db:alone", "db:x"],
    )
    lineage_of_a = [("self", "a", 0), ("downstream", "c", 2)]
    lineage_of_a += [
        (direction, name, hops)
        for direction in ("upstream", "downstream")
        for name, hops in [("b", 1), ("a", 2)]
    ]
    assert_rows_equal(
        lineage_df,
        [
            *[
                ("db:a", direction, "db", name, hops)
                for direction, name, hops in lineage_of_a
            ],
            ("db:a", "upstream", "s3://lake", "raw", 1),
            ("s3://lake/raw", "self", "s3://lake", "raw", 0),
            *[
                ("s3://lake/raw", "downstream", "db", name, hops)
                for hops, name in enumerate("abc", 1)
            ],
            ("db:alone", "self", "db", "alone", 0),
            ("db:x", "unknown", "", "", None),
        ],
    )


def test_cyclic_jobs_run_in_one_wave_after_all_upstream_jobs(tables):
    jobs = [
        job("a", "1", "1"),
        job("b", "1", "2"),
        job("c", "1 4", "3"),
        job("d", "2 3", "4"),
        job("e", "1 3", ""),
        job("f", "", ""),
    ]
    tables.add("run_events", jobs)
    order_df = tables.run(lineage_graph.job_rerun_order).select(
        "job_name", "feeders", "group_name", "group_size", "wave"
    )
    singleton_groups = [
        ("a", 0, "a", 1, 0),
        ("b", 1, "b", 1, 1),
        ("e", 2, "e", 1, 3),
        ("f", 0, "f", 1, 0),
    ]
    assert_rows_equal(
        order_df, [*singleton_groups, ("c", 2, "c", 2, 2), ("d", 2, "c", 2, 2)]
    )


def test_rerun_order_matches_reference_when_path_doubling_is_too_costly(
    tables, monkeypatch
):
    monkeypatch.setattr(graph._JoinSize, "is_affordable", lambda *_: False)
    rng = random.Random(3)
    job_inputs = [
        " ".join(str(i + rng.randint(-4, 2)) for _ in range(2)) for i in range(16)
    ]
    tables.add(
        "run_events",
        [job(f"job{i}", inputs, str(i)) for i, inputs in enumerate(job_inputs)],
    )
    assert_rows_equal(
        tables.run(lineage_graph.job_rerun_order),
        brute_force.job_rerun_order(brute_force.InputTables(tables.data_dir)),
    )
