"""Parquet tables with keyed upserts and atomic commits.

A commit writes only the changed rows to a new folder and then creates an empty marker file.
Readers only see commits that have a marker, so a failure at any point leaves the last committed
state readable. Files are never modified or deleted. The markers also record which deliveries or
batches have been processed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadledger.functions.quoting import quote_identifiers
from leadledger.operators.dedup import keep_last
from leadledger.operators.joins import build_key_prefilter
from leadledger.operators.reshape import union_all
from leadledger.sources import folders

# Tombstone flag: a change row with this column set to true deletes its key.
DELETED_COLUMN = "_deleted"

_COMMIT_COLUMN = "_commit"

# Commit kinds for keyed tables: all rows, all changes since the snapshot, or this commit's changes.
_SNAPSHOT = "snapshot"
_CUMULATIVE_CHANGES = "cumulative"
_INCREMENTAL_CHANGES = "changes"


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    label: str


class TableStore:
    """Tables in one folder that are committed together. Supports only one writer at a time.

    ``keys`` maps each table to its non-null key columns; a table without keys is append-only. To
    keep reads cheap, accumulated changes are compacted every ``compact_every`` commits. A new
    snapshot is written only once those changes reach ``rewrite_share`` of the last snapshot's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, Sequence[str]],
        compact_every: int = 16,
        rewrite_share: float = 0.1,
    ) -> None:
        self.folder = folder
        self._spark = spark
        self._keys = keys
        self._compact_every = compact_every
        self._rewrite_share = rewrite_share
        self._marker_folder = f"{folder}/commits"
        markers = folders.list_names(spark, self._marker_folder)
        self._commits = [_Commit(*marker.split("-", 3)) for marker in markers]

    @property
    def labels(self) -> list[str]:
        """The labels of all completed commits, oldest first."""
        return [unquote(commit.label) for commit in self._commits]

    @property
    def is_new(self) -> bool:
        return not self._commits

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest completed commit."""
        if self.is_new:
            raise FileNotFoundError(f"Nothing has been committed to {self.folder}")
        if not self._keys[table]:
            return self._load(table, self._commits)
        return self._read_keyed(table, lambda df: df)

    def matching(self, table: str, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``. Evaluates ``df`` several times.

        Files are sorted, so a range filter on the leading key skips most out-of-range data. The
        rest is prefiltered by key during the scan, so only likely matches are shuffled.
        """
        keys = list(self._keys[table])
        leading_key = col(keys[0])
        key_type = df.schema[keys[0]].dataType
        bounds = df.agg(
            F.min(leading_key).cast("string"), F.max(leading_key).cast("string")
        ).first()
        in_range = leading_key.between(*(lit(bound).cast(key_type) for bound in bounds))
        prefilter = build_key_prefilter(df, keys)
        candidates_df = self._read_keyed(
            table, lambda stored_df: prefilter(stored_df.filter(in_range))
        )
        return candidates_df.join(df, keys, "left_semi").select(
            *quote_identifiers(candidates_df.columns)
        )

    def with_stored(self, table: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the stored rows that match its keys."""
        return df if self.is_new else union_all([df, self.matching(table, df)])

    def commit(self, label: str, /, **changes: DataFrame) -> None:
        """Atomically upsert or append rows across all tables. Expects at most one row per key."""
        commit_number = f"{len(self._commits):010d}"
        commit = _Commit(
            commit_number, self._next_kind(), uuid.uuid4().hex, quote(label, safe="")
        )
        for table, keys in self._keys.items():
            df = changes[table]
            if keys:
                # Sorted files let a reader that filters on the leading key skip most pages.
                df = self._keyed_content(table, df, commit).sortWithinPartitions(
                    keys[0]
                )
            df.write.parquet(self._path(table, commit))
        if folders.count_entries(self._spark, self._marker_folder) != len(
            self._commits
        ):
            raise RuntimeError(
                f"Another writer has committed to {self.folder} in the meantime"
            )
        folders.create_marker(self._spark, f"{self._marker_folder}/{'-'.join(commit)}")
        self._commits.append(commit)

    def _read_keyed(
        self, table: str, apply_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        snapshot, deltas = self._current()
        snapshot_df = apply_filter(self._load(table, [snapshot]))
        return (
            self._applied(table, snapshot_df, apply_filter(self._load(table, deltas)))
            if deltas
            else snapshot_df
        )

    def _current(self) -> tuple[_Commit, list[_Commit]]:
        """Return the latest snapshot and the delta commits to apply on top of it."""
        snapshot, deltas = self._commits[0], []
        for commit in self._commits:
            if commit.kind == _SNAPSHOT:
                snapshot, deltas = commit, []
            else:
                deltas = (
                    [commit]
                    if commit.kind == _CUMULATIVE_CHANGES
                    else [*deltas, commit]
                )
        return snapshot, deltas

    def _next_kind(self) -> str:
        if self.is_new:
            return _SNAPSHOT
        snapshot, deltas = self._current()
        if len(deltas) < self._compact_every:
            return _INCREMENTAL_CHANGES
        should_rewrite = self._keyed_bytes(
            deltas
        ) >= self._rewrite_share * self._keyed_bytes([snapshot])
        return _SNAPSHOT if should_rewrite else _CUMULATIVE_CHANGES

    def _keyed_content(
        self, table: str, changes_df: DataFrame, commit: _Commit
    ) -> DataFrame:
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes_df.columns else lit(False)
        )
        changes_df = changes_df.withColumns(
            {DELETED_COLUMN: is_deleted, _COMMIT_COLUMN: lit(int(commit.number))}
        )
        if self.is_new:
            return _drop_tombstones(changes_df)
        if commit.kind == _INCREMENTAL_CHANGES:
            return changes_df
        snapshot, deltas = self._current()
        changes_df = union_all([self._load(table, deltas), changes_df])
        if commit.kind == _CUMULATIVE_CHANGES:
            return keep_last(changes_df, self._keys[table], [_COMMIT_COLUMN])
        return self._applied(table, self._load(table, [snapshot]), changes_df)

    def _applied(
        self, table: str, snapshot_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        keys = list(self._keys[table])
        unchanged_df = snapshot_df.join(changes_df, keys, "left_anti").select(
            *quote_identifiers(snapshot_df.columns)
        )
        return union_all(
            [
                unchanged_df,
                _drop_tombstones(keep_last(changes_df, keys, [_COMMIT_COLUMN])),
            ]
        )

    def _keyed_bytes(self, commits: Sequence[_Commit]) -> int:
        keyed_tables = [table for table, keys in self._keys.items() if keys]
        paths = [
            self._path(table, commit) for table in keyed_tables for commit in commits
        ]
        return sum(folders.size_in_bytes(self._spark, path) for path in paths)

    def _load(self, table: str, commits: Sequence[_Commit]) -> DataFrame:
        paths = [self._path(table, commit) for commit in commits]
        return self._spark.read.parquet(*paths, mergeSchema=len(paths) > 1)

    def _path(self, table: str, commit: _Commit) -> str:
        return f"{self.folder}/{table}/{commit.number}-{commit.attempt}"


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN, _COMMIT_COLUMN)
