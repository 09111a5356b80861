"""Generate a corrupted and skewed copy of the sample tables. All corruption is synthetic.

Injects nulls at every nesting level, missing or wrongly typed JSON fields, tied timestamps, and a
hot key covering a third of the rows. Rows are then shuffled and split across several files.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (key columns, other non-nullable columns).
PROTECTED_COLUMNS = {
    "run_events": (
        "event_id",
        "received_at event_time run_id job_namespace job_name producer",
    ),
    "event_inbox": ("inbox_id", "received_at"),
    "expected_events": ("expected_id", "job_name event_pos document"),
    "scheduler_log": ("storage_id", "run_id logged_at"),
    "task_instances": ("instance_id", "dag_id task_id dag_run_id execution_date"),
    "db_columns": (
        "data_source table_catalog table_schema table_name column_name",
        "ordinal_position",
    ),
    "query_log": ("query_id", "data_source executed_at"),
    "warehouse_jobs": ("job_id fetched_at", ""),
    "build_artifacts": ("invocation_id", "project_name started_at"),
    "validation_results": ("validation_id", "validated_at suite_name batch_id"),
    "command_log": ("execution_id node_pos", "node_class"),
    "stage_metrics": ("task_id", "execution_id job_id stage_id finished_at"),
    "task_folders": ("instance_id", ""),
    "script_log": ("script_id", "data_source executed_at"),
    "spark_history": ("line_id", "app_id"),
    "customer": ("c_custkey", ""),
    "part": ("p_partkey", ""),
    "orders": ("o_orderkey", ""),
    "lineitem": ("l_orderkey l_partkey", ""),
    "events": ("event_id", ""),
    "documents": ("doc_id", ""),
    "embeddings": ("vec_id", ""),
}

# Columns to skew by copying the first row's value into a third of the rows.
SKEW_KEYS = {
    "run_events": ("job_namespace", "job_name"),
    "scheduler_log": ("run_id",),
    "stage_metrics": ("execution_id",),
    "orders": ("o_custkey",),
}

CORRUPTION_RATE = 0.03


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    for name, (key_columns, non_null_columns) in PROTECTED_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows, corrupted_by_key = table.to_pylist(), {}
        first_row = dict(rows[0])
        for index, row in enumerate(rows):
            key = tuple(row[column] for column in key_columns.split())
            if key not in corrupted_by_key:
                if rng.random() < 1 / 3:
                    row |= {
                        column: first_row[column] for column in SKEW_KEYS.get(name, ())
                    }
                if name == "run_events" and rng.random() < 0.3:
                    row["event_time"] = row["event_time"].replace(
                        minute=0, second=0, microsecond=0
                    )
                corrupted_by_key[key] = _corrupt_row(
                    row, f"{key_columns} {non_null_columns}".split(), rng
                )
            rows[index] = corrupted_by_key[key]
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                part_table, target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _corrupt_row(row: dict, protected_columns: list[str], rng: random.Random) -> dict:
    corrupted = {column: _corrupt_value(value, rng) for column, value in row.items()}
    return corrupted | {column: row[column] for column in protected_columns}


def _corrupt_value(value, rng: random.Random):
    if isinstance(value, tuple):
        return value[0], _corrupt_value(value[1], rng)
    if rng.random() < CORRUPTION_RATE:
        return (
            rng.choice([None, float("nan"), float("inf")])
            if isinstance(value, float)
            else None
        )
    if isinstance(value, dict):
        return {
            key: _corrupt_value(field_value, rng) for key, field_value in value.items()
        }
    if isinstance(value, list):
        return [_corrupt_value(element, rng) for element in value]
    if isinstance(value, str) and value[:2] in ('{"', "[{"):
        try:
            return json.dumps(_corrupt_json(json.loads(value), rng), ensure_ascii=False)
        except ValueError:
            return value
    return value


def _corrupt_json(value, rng: random.Random):
    if rng.random() < CORRUPTION_RATE / 3:
        return rng.choice([None, "n/a", [], {}])
    if isinstance(value, dict):
        retained_keys = [key for key in value if rng.random() > CORRUPTION_RATE / 3]
        return {key: _corrupt_json(value[key], rng) for key in retained_keys}
    if isinstance(value, list):
        return [_corrupt_json(element, rng) for element in value]
    return value
