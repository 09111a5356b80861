"""Build extractors for custom operators and run them with per-instance error isolation.

An extractor is a function that maps task instances to one row per `instance_id` with any of the four
columns of `facets.event_metadata`. It may also return an `error` message for an instance.
"""

from collections import deque
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions import facets
from lineloom.functions.columns import distinct, union_all
from lineloom.functions.naming import location_dataset
from lineloom.session import stage_as_table

Extractor = Callable[[DataFrame], DataFrame]

# Limit on the number of batches attempted while bisecting to find the instances an extractor fails on.
MAX_ATTEMPTS = 256

_FOLDER_RESULT_SCHEMA = "inputs array<string>, outputs array<string>, error string"


def from_folder_function(
    get_folders: Callable[[dict], tuple[Iterable, Iterable]], *columns: str
) -> Extractor:
    """Create an extractor from a Python function that returns one instance's input and output folders.

    The function receives `columns` as a dict. Its exceptions are caught inside the UDF and stored as
    that instance's `error`, so failures cause no extra work.
    """

    def extract_batch(instances: pa.Array) -> pa.Array:
        results = []
        for instance in instances.to_pylist():
            try:
                inputs, outputs = (
                    [str(folder) for folder in folders or () if folder]
                    for folders in get_folders(instance)
                )
                results.append((inputs, outputs, None))
            except Exception as error:
                results.append((None, None, f"{type(error).__name__}: {error}"))
        folders_type = pa.list_(pa.string())
        return pa.array(
            results,
            pa.struct(
                {"inputs": folders_type, "outputs": folders_type, "error": pa.string()}
            ),
        )

    def build_entries(folders_column: str) -> Column:
        datasets = distinct(
            F.transform(folders_column, lambda folder: location_dataset(folder))
        )
        return F.transform(
            datasets,
            lambda dataset: facets.dataset_entry(dataset["namespace"], dataset["name"]),
        )

    def extract(instances_df: DataFrame) -> DataFrame:
        extracted_df = instances_df.select(
            "instance_id",
            F.arrow_udf(extract_batch, _FOLDER_RESULT_SCHEMA)(F.struct(*columns)).alias(
                "found"
            ),
        )
        metadata = facets.event_metadata(
            inputs=build_entries("found.inputs"), outputs=build_entries("found.outputs")
        )
        return extracted_df.select("instance_id", *metadata, "found.error")

    return extract


def run_with_error_isolation(
    extractor: Extractor, instances_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Run an extractor and return its staged results, with an `error` for each instance on which it raises.

    A single error fails the whole query, so failed batches are bisected until the failing instances are
    isolated. If a batch still fails after `max_attempts`, or its query cannot be built at all, every
    instance in it is reported with the same error.
    """
    empty_df = instances_df.limit(0).select(
        "instance_id", *facets.event_metadata(), F.lit("").alias("error")
    )
    results = [empty_df]
    pending_batches = deque([instances_df])
    attempts = 1
    while pending_batches:
        batch_df = pending_batches.popleft()
        extracted_df = None
        try:
            extracted_df = union_all([empty_df, extractor(batch_df)]).select(
                *empty_df.columns
            )
            results.append(stage_as_table(extracted_df))
        except Exception as error:
            min_id, max_id = batch_df.agg(
                F.min("instance_id"), F.max("instance_id")
            ).first()
            if extracted_df is None or min_id == max_id or attempts >= max_attempts:
                results.append(
                    batch_df.select(
                        "instance_id", F.lit(str(error) or repr(error)).alias("error")
                    )
                )
            else:
                mid_id, attempts = (min_id + max_id) // 2, attempts + 2
                id_ranges = (min_id, mid_id), (mid_id + 1, max_id)
                pending_batches += [
                    instances_df.filter(F.col("instance_id").between(*id_range))
                    for id_range in id_ranges
                ]
    return union_all(results)
