"""Upserts into plain Parquet folders, for clusters without a transactional table format."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from lineloom.functions.columns import union_all
from lineloom.operators.ordered import get_latest_per_key
from lineloom.sinks.files import (
    create_empty_dataframe,
    is_write_complete,
    matching_paths,
    get_folder_size_bytes,
    anti_join_on_key,
)

_DELETED_COLUMN = "_deleted"

# Commits are bucketed by number into nested folders of these sizes, to keep directory listings small.
_COMMIT_BUCKET_SIZES = (10_000, 100)


class _Commit(NamedTuple):
    """The net changes of commits `first` through `number`; a full snapshot if `first` is 0."""

    number: int
    first: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as one numbered folder per commit.

    A commit becomes visible once Spark writes its `_SUCCESS` marker. Earlier commits are immutable,
    so an interrupted write leaves the table unchanged. An upsert writes only a delta until `merge_after`
    similarly sized commits have accumulated, then compacts them to keep reads fast. A large table is
    therefore rewritten only once the deltas reach half its size. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    merge_after: int = 8

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot just prior to commit `before`."""
        live_commits = list(self._live_commits(before))
        if not live_commits:
            return create_empty_dataframe(self.spark, self.schema)
        return (
            self._net_effect(live_commits)
            .filter(F.isnull(_DELETED_COLUMN))
            .select(*self.schema.names)
        )

    def last_commit(self) -> int | None:
        """Return the number of the latest complete commit, or None if there is none."""
        return next((commit.number for commit in self._live_commits(None)), None)

    def superseded_folders(self) -> list[str]:
        """List commit folders not needed for reads or for replaying the last commit, for the caller to delete."""
        retained_commits = {
            *self._live_commits(None),
            *self._live_commits(self.last_commit()),
        }
        all_commits = self._newest_first(
            partial(matching_paths, self.spark), self.path, math.inf
        )
        return [
            self._folder(commit)
            for commit in all_commits
            if commit not in retained_commits
        ]

    def replace(self, df: DataFrame, commit: int | None = None) -> None:
        """Replace the table's contents with `df`."""
        self._write(df.select(*self.schema.names), _Commit(self._numbered(commit), 0))

    def upsert(
        self, df: DataFrame, deleted: DataFrame | None = None, commit: int | None = None
    ) -> None:
        """Upsert the rows in `df` and delete the keys in `deleted`. The two must have disjoint keys.

        Streaming callers pass the batch id as `commit`, so that replays are idempotent.
        """
        number = self._numbered(commit)
        live_commits = list(self._live_commits(commit))
        changes = df.select(
            *self.schema.names, F.lit(None).cast("boolean").alias(_DELETED_COLUMN)
        )
        if deleted is not None:
            changes = union_all(
                [
                    changes,
                    deleted.select(*self.keys, F.lit(True).alias(_DELETED_COLUMN)),
                ]
            )
        first = number if live_commits else 0
        if commits_to_compact := self._due_for_merging(live_commits):
            changes = anti_join_on_key(
                self._net_effect(commits_to_compact), changes, self.keys
            ).unionByName(changes)
            first = commits_to_compact[-1].first
        self._write(
            changes if first else changes.filter(F.isnull(_DELETED_COLUMN)),
            _Commit(number, first),
        )

    def upsert_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch; intended as a `foreachBatch` callback."""
        self.upsert(df, commit=batch_id)

    def merge(self, updates: DataFrame, when_matched: Mapping[str, Column]) -> None:
        """Upsert `updates`, first applying the `when_matched` assignments to rows whose key already exists."""
        existing_keys = self.read().select(F.struct(*self.keys).alias("_stored_key"))
        joined = updates.join(
            existing_keys, F.struct(*self.keys) == F.col("_stored_key"), "left"
        )
        assignments = {
            name: F.when(F.isnotnull("_stored_key"), value).otherwise(F.col(name))
            for name, value in when_matched.items()
        }
        self.upsert(joined.withColumns(assignments))

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> None:
        """Update non-key columns in the rows that match `condition`."""
        self.upsert(self.read().filter(condition).withColumns(dict(assignments)))

    def delete(self, condition: Column) -> None:
        """Delete the rows that match `condition`."""
        df = self.read()
        self.upsert(df.limit(0), deleted=df.filter(condition))

    def _numbered(self, commit: int | None) -> int:
        if commit is not None:
            return commit
        last_number = self.last_commit()
        return 0 if last_number is None else last_number + 1

    def _folder(self, commit: _Commit) -> str:
        bucket_path = "/".join(
            str(commit.number // size * size) for size in _COMMIT_BUCKET_SIZES
        )
        return f"{self.path}/{bucket_path}/{commit.number}-since-{commit.first}"

    def _newest_first(
        self, list_paths, folder: str, before: float
    ) -> Iterator[_Commit]:
        """Yield complete commits numbered below `before`, newest first. Folders are listed lazily."""
        names = [path.rpartition("/")[2] for path in list_paths(folder, "[0-9]*")]
        for number, *first in sorted(
            ([int(part) for part in name.split("-since-")] for name in names),
            reverse=True,
        ):
            if number < before and not first:
                yield from self._newest_first(list_paths, f"{folder}/{number}", before)
            elif number < before and is_write_complete(
                self.spark, self._folder(_Commit(number, *first))
            ):
                yield _Commit(number, *first)

    def _live_commits(self, before: int | None) -> Iterator[_Commit]:
        """Yield the commits that make up the table, from the newest back to a full snapshot."""
        list_paths = cache(partial(matching_paths, self.spark))
        before = math.inf if before is None else before
        while before and (
            commit := next(self._newest_first(list_paths, self.path, before), None)
        ):
            yield commit
            before = commit.first

    def _due_for_merging(self, live_commits: list[_Commit]) -> list[_Commit]:
        """Select the newest commits to compact, or none if fewer than `merge_after` qualify.

        Selection stops at the first commit that is more than twice the combined size of all newer commits.
        """
        candidates, newer_bytes = [], 0
        for commit in live_commits if len(live_commits) >= self.merge_after else ():
            size = get_folder_size_bytes(self.spark, self._folder(commit))
            if candidates and size > 2 * newer_bytes:
                break
            candidates.append(commit)
            newer_bytes += size
        return candidates if len(candidates) >= self.merge_after else []

    def _net_effect(self, commits: list[_Commit]) -> DataFrame:
        """Return the latest row or tombstone per key. The oldest commit is the largest, so it is only anti-joined."""
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(_DELETED_COLUMN, BooleanType())])
        )
        *deltas, base = [
            reader.parquet(self._folder(c)).withColumn("_commit", F.lit(c.number))
            for c in commits
        ]
        if not deltas:
            return base.drop("_commit")
        changes = (
            get_latest_per_key(union_all(deltas), self.keys, ["_commit"])
            if len(deltas) > 1
            else deltas[0]
        )
        return (
            anti_join_on_key(base, union_all(deltas), self.keys)
            .unionByName(changes)
            .drop("_commit")
        )

    def _write(self, df: DataFrame, commit: _Commit) -> None:
        df.write.mode("overwrite").parquet(self._folder(commit))
