"""Read, validate and parse the raw event payloads received by a gateway."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    all_matching_labels,
    let,
    alias_columns,
    make_struct,
    with_computed_columns,
)
from lineloom.functions.documents import document, may_exceed_limits, with_parsed_json
from lineloom.functions.facets import EVENT_TYPES
from lineloom.functions.ids import is_uuid
from lineloom.functions.naming import is_named
from lineloom.functions.times import event_time
from lineloom.sources.tables import SCHEMAS

INBOX_COLUMNS = ("inbox_id", "received_at", "source_id", "payload")

# Schema for the map and array fields of an event document. A facet may be any JSON value.
_FACETS_SCHEMA = "map<string,variant>"
EVENT_SCHEMA = f"""struct<
    run:struct<facets:{_FACETS_SCHEMA}>, job:struct<facets:{_FACETS_SCHEMA}>,
    inputs:array<struct<namespace:string,name:string,facets:{_FACETS_SCHEMA},inputFacets:{_FACETS_SCHEMA}>>,
    outputs:array<struct<namespace:string,name:string,facets:{_FACETS_SCHEMA},outputFacets:{_FACETS_SCHEMA}>>>"""

_LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_PARTITION_BITS = 16
_SPLIT_BITS, _LINE_BITS = 20, 27


def write_gateway_log(inbox: DataFrame, path: str) -> None:
    """Write inbox rows as JSON Lines, one per request, with the request body as a string in `payload`."""
    inbox.select(*INBOX_COLUMNS).write.mode("overwrite").json(
        path, timestampFormat=_LOG_TIME_FORMAT
    )


def read_gateway_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the files written by `write_gateway_log`. For corrupt records, the raw line becomes the payload."""
    schema = f"{SCHEMAS['event_inbox']}, damaged string"
    log_df = spark.read.option("maxStringLen", 2**31 - 1).json(
        path,
        schema,
        timestampFormat=_LOG_TIME_FORMAT,
        columnNameOfCorruptRecord="damaged",
    )
    return log_df.select(
        *INBOX_COLUMNS[:3], F.coalesce("damaged", "payload").alias("payload")
    )


def read_event_lines(spark: SparkSession, path: str, load_no: int = 0) -> DataFrame:
    """Read text files with one raw event per line, such as an export, as inbox rows.

    The lines have no IDs, so `inbox_id` is generated from the load number, file split and line number.
    """
    if not 0 <= load_no < 2 ** (63 - _SPLIT_BITS - _LINE_BITS):
        raise ValueError("load_no is too large to number bare lines by")
    split_id = F.spark_partition_id().cast("bigint") + (load_no << _SPLIT_BITS)
    columns = alias_columns(
        inbox_id=F.shiftleft(split_id, _LINE_BITS)
        + F.monotonically_increasing_id() % 2**_LINE_BITS,
        received_at="_metadata.file_modification_time",
        source_id="_metadata.file_name",
        payload="value",
    )
    return spark.read.text(path).select(*columns)


def kafka_records_to_inbox(records: DataFrame) -> DataFrame:
    """Convert a single topic's records from Spark's Kafka source schema to inbox rows."""
    return records.select(
        *alias_columns(
            inbox_id=F.shiftleft("offset", _PARTITION_BITS) + F.col("partition"),
            received_at="timestamp",
            source_id=F.col("key").cast("string"),
            payload=F.col("value").cast("string"),
        )
    )


def validate_payloads(inbox: DataFrame) -> DataFrame:
    """Validate payloads against the event schema, adding the parsed `event`, its `header` and all `violations`.

    A payload that is not a JSON object is 'malformed'. One that is too deeply nested or too large
    to parse is 'beyond_limits'. Only rejected rows keep their `payload`.
    """
    event = document("event")

    def has_unnamed_dataset(field_name: str) -> Column:
        datasets = event[field_name].read("array<struct<namespace:string,name:string>>")
        return F.exists(datasets, lambda entry: ~is_named(entry))

    header_struct = make_struct(
        is_object=event.is_object,
        event_type=event["eventType"].text,
        has_time=event["eventTime"].is_present,
        event_time=event_time(event["eventTime"].text),
        run_id=event["run"]["runId"].text,
        job_namespace=event["job"]["namespace"].text,
        job_name=event["job"]["name"].text,
        producer=event["producer"].text,
        schema_url=event["schemaURL"].text,
        has_unnamed=has_unnamed_dataset("inputs") | has_unnamed_dataset("outputs"),
    )
    header = F.col("header")
    violations = all_matching_labels(
        {
            "missing_run_id": header["run_id"].isNull(),
            "bad_run_id": ~is_uuid(header["run_id"]),
            "missing_job": header["job_namespace"].isNull()
            | header["job_name"].isNull(),
            "missing_time": ~header["has_time"],
            "bad_time": header["has_time"] & header["event_time"].isNull(),
            "bad_event_type": ~header["event_type"].isin(*EVENT_TYPES),
            "missing_producer": header["producer"].isNull(),
            "missing_schema_url": header["schema_url"].isNull(),
            "bad_dataset": header["has_unnamed"],
        }
    )
    parse_error = F.when(may_exceed_limits("payload"), "beyond_limits").otherwise(
        "malformed"
    )
    parsed = with_computed_columns(
        with_parsed_json(inbox, event="payload"), header=header_struct
    )
    validated = with_computed_columns(
        parsed,
        violations=F.when(header["is_object"], violations).otherwise(
            F.array(parse_error)
        ),
    )
    rejected_payload = F.when(F.size("violations") > 0, F.col("payload"))
    return validated.withColumn("payload", rejected_payload).select(
        *INBOX_COLUMNS, "event", "header", "violations"
    )


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return payloads with no violations, converted to the event table schema."""

    def serialize_facets(facets: Column | str) -> Column:
        return F.transform_values(
            facets,
            lambda _, facet: let(
                F.to_json(facet),
                lambda facet_json: F.when(facet_json != "null", facet_json),
            ),
        )

    def build_dataset_entries(role: str) -> Column:
        return F.transform(
            f"body.{role}s",
            lambda entry: make_struct(
                namespace=entry["namespace"],
                name=entry["name"],
                facets=serialize_facets(entry["facets"]),
                **{f"{role}_facets": serialize_facets(entry[f"{role}Facets"])},
            ),
        )

    accepted = validated.filter(F.size("violations") == 0)
    return with_computed_columns(
        accepted, body=document("event").read(EVENT_SCHEMA)
    ).select(
        F.col("inbox_id").alias("event_id"),
        "received_at",
        F.coalesce("header.event_type", F.lit("OTHER")).alias("event_type"),
        "header.event_time",
        "header.run_id",
        "header.job_namespace",
        "header.job_name",
        *alias_columns(
            run_facets=serialize_facets("body.run.facets"),
            job_facets=serialize_facets("body.job.facets"),
            inputs=build_dataset_entries("input"),
            outputs=build_dataset_entries("output"),
        ),
        "header.producer",
        "header.schema_url",
    )


def get_rejected_payloads(validated: DataFrame) -> DataFrame:
    """Return the original inbox rows that failed validation, with their `violations`."""
    return validated.filter(F.size("violations") > 0).select(
        *INBOX_COLUMNS, "violations"
    )
