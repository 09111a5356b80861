"""Builders for small test tables and rows."""

import inspect
import itertools
import json
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lineloom.sources.tables import SCHEMAS, read_table

_id_counter = itertools.count(1)


def at(minutes: float) -> datetime:
    return datetime(2024, 3, 4) + timedelta(minutes=minutes)


def make_uuid(number: int) -> str:
    return f"00000000-0000-4000-8000-{number:012x}"


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema), timestamp_utc=False)
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: list[str | None]
) -> list:
    """Evaluate an expression over a `text` column built from `texts` and return the values in input order."""
    df = make_dataframe(spark, "text string", [(text,) for text in texts])
    return [
        row.asDict(recursive=True)["value"]
        for row in df.select(expression.alias("value")).collect()
    ]


def facets(**facets_by_name) -> list[tuple]:
    """Build a facet map, serializing values other than strings and None as JSON."""
    return [
        (name, value if value is None or isinstance(value, str) else json.dumps(value))
        for name, value in facets_by_name.items()
    ]


def dataset(
    name: str | None, namespace: str | None = "db", role_facets=None, **dataset_facets
) -> dict:
    entry = {"namespace": namespace, "name": name, "facets": facets(**dataset_facets)}
    return entry | {"input_facets": role_facets, "output_facets": role_facets}


def event(
    run: str, event_type: str | None, minutes: float, job: str = "job", **columns
) -> dict:
    """Build a stored event row. Event ids increase with each call."""
    return {
        "event_id": next(_id_counter),
        "received_at": at(minutes),
        "event_type": event_type,
        "event_time": at(minutes),
        "run_id": run,
        "job_namespace": "ns",
        "job_name": job,
        "producer": "tests",
        **columns,
    }


def payload(**overrides) -> str:
    """Build a valid JSON event payload and apply `overrides`. Fields set to `...` are omitted."""
    document = {
        "eventType": "START",
        "eventTime": "2024-03-04T00:00:00Z",
        "run": {"runId": make_uuid(1)},
        "job": {"namespace": "ns", "name": "job"},
        "producer": "tests",
        "schemaURL": "schema",
    }
    return json.dumps(
        {
            key: value
            for key, value in (document | overrides).items()
            if value is not ...
        }
    )


def make_inbox_rows(*payloads: str | None, first_id: int = 1) -> list[tuple]:
    return [
        (inbox_id, at(inbox_id), "gate", text)
        for inbox_id, text in enumerate(payloads, start=first_id)
    ]


def fields_of(facet_map: dict[str, str]) -> dict[str, dict]:
    """Parse serialized facets and drop `_producer` and `_schemaURL`, which every facet must have."""
    parsed = {name: json.loads(text) for name, text in facet_map.items()}
    for fields in parsed.values():
        del fields["_producer"], fields["_schemaURL"]
    return parsed


class Tables:
    """Manages a test's input tables and job output directory."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.data_dir = str(folder / "data")
        self.output_dir = str(folder / "output")

    def add(self, name: str, rows: list, schema: str | None = None) -> DataFrame:
        """Append a file with a later modification time than all previous files, and return the whole table."""
        part_number = next(_id_counter)
        path = Path(self.data_dir) / f"{name}.parquet" / f"part-{part_number}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(schema or SCHEMAS[name], rows), path)
        os.utime(path, (time.time(), time.time() + part_number))
        return read_table(self.spark, self.data_dir, name)

    def run(self, job, **options) -> DataFrame:
        if "output_dir" in inspect.signature(job).parameters:
            options["output_dir"] = self.output_dir
        return job(self.spark, self.data_dir, **options)

    def stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.output_dir}/{name}")

    def all_output(self) -> str:
        """Return the contents of all output tables as a single searchable string."""
        files = [
            path for path in Path(self.output_dir).rglob("*.parquet") if path.is_file()
        ]
        return str([pq.ParquetFile(path).read().to_pylist() for path in files])
