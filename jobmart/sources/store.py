"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet can neither update rows nor replace a table that is being read. Each change is therefore
written to a new directory, and a numbered manifest, created last, lists the directories of every table:

    <root>/<table>/<part>/*.parquet
    <root>/manifests/0000000042.json

Readers use the latest manifest, so they never see a partial commit. Nothing is deleted,
which keeps earlier versions readable. The store assumes a single writer; a concurrent writer fails
when it tries to create the same manifest.

A change can request that its table be bucketed by a column. Existing rows are then shuffled once.
After that, only incoming rows are shuffled, as reads, merges and compaction all run per bucket.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, when
from pyspark.sql.types import StructType

from jobmart.operators.skew import SizedTable, lookup_join
from jobmart.sources.buckets import TABLE_CODEC, BucketSpec
from jobmart.sources.files import Folder
from jobmart.workspace import run_concurrently, get_shuffle_partitions

# A table is compacted into a single part once it has this many parts, which bounds the read cost.
# Appended parts need no merge on read, so their limit is higher.
MAX_PARTS = 16
MAX_APPENDED_PARTS = 256


@dataclass(frozen=True)
class Append:
    """Append rows to a table, optionally bucketing it by the `bucket_by` column."""

    rows: DataFrame
    bucket_by: str | None = None

    def apply(self, table: DataFrame) -> DataFrame:
        """Return the table with the rows appended."""
        return table.unionByName(self.rows)


@dataclass(frozen=True)
class Upsert:
    """Insert or update rows by a unique, non-null `key`, and delete the other keys listed in `removed`.

    `bucket_by` optionally names a high-cardinality key column (few rows per value) to bucket the table by.
    """

    rows: DataFrame
    key: Sequence[str]
    removed: DataFrame | None = None
    bucket_by: str | None = None

    def apply(self, table: DataFrame) -> DataFrame:
        """Return the table with the upsert applied. It is shuffled only if there are too many keys to broadcast."""
        changed_keys = SizedTable.of(self.entries().select(*self.key))
        unchanged_rows = table.join(changed_keys.hashed(), list(self.key), "left_anti")
        return unchanged_rows.unionByName(self.rows).select(*table.columns)

    def entries(self) -> DataFrame:
        """Return the upserted rows plus tombstones for deleted keys, distinguished by `_removed`."""
        upserts = self.rows.withColumn("_removed", lit(False))
        if self.removed is None:
            return upserts
        tombstones = self.removed.select(*self.key, lit(True).alias("_removed"))
        return upserts.unionByName(tombstones, allowMissingColumns=True)


@dataclass(frozen=True)
class SetFlag:
    """Set a boolean column to true in all existing rows where it is not null, without rewriting stored data."""

    column: str

    def apply(self, table: DataFrame) -> DataFrame:
        """Return the table with the flag set."""
        return table.withColumn(self.column, when(isnotnull(self.column), True))


# A plain DataFrame overwrites the table.
Change = DataFrame | Append | Upsert | SetFlag


@dataclass(frozen=True)
class Snapshot:
    """One version of all tables under `root`, with the accumulated commit metadata in `notes`."""

    spark: SparkSession
    root: str
    initial: Mapping[str, DataFrame]
    version: int = 0
    layout: Mapping[str, dict[str, Any]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.layout or name in self.initial

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(
        self,
        name: str,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read a table, optionally applying `key_filter` to select rows by their key columns.

        The filter is pushed down below the upsert merge, so excluded rows are never shuffled.
        """
        if not self.is_stored(name):
            return key_filter(self.initial[name])
        scans = {
            placeholder: key_filter(self._scan(name, *source))
            for placeholder, source in self._sources(name).items()
        }
        can_skip_merge = len(scans) == 1 and not self.layout[name].get("flags")
        return (
            scans["base"]
            if can_skip_merge
            else self.spark.sql(self._merge_sql(name), **scans)
        )

    def matching(self, name: str, keys: SizedTable) -> DataFrame:
        """Semi-join a table with `keys`, which holds non-null values for one or more of its key columns."""
        if self._buckets(name):
            return self.read(
                name,
                lambda rows: rows.join(keys.hashed(), keys.rows.columns, "left_semi"),
            )
        return self.read(
            name, lambda rows: lookup_join(rows, keys, keys.rows.columns, "left_semi")
        )

    def before_and_added(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return a bucketed table's rows from before its last append, and the rows that append added."""
        *previous_paths, latest_path = self.paths(name)
        return self._scan(name, self.schema(name), previous_paths), self._scan(
            name, self.schema(name), [latest_path]
        )

    def as_sql(self, name: str) -> str:
        """Return a query that reads this version of a stored table, suitable for a view definition."""
        sources = self._sources(name).items()
        return self._merge_sql(name).format(
            **{
                placeholder: self._relation(name, *source)
                for placeholder, source in sources
            }
        )

    def is_stored(self, name: str) -> bool:
        """Check whether a commit has written the table."""
        return name in self.layout

    def schema(self, name: str) -> StructType:
        """Return the schema of a stored table."""
        return StructType.fromJson(self.layout[name]["schema"])

    def paths(self, name: str) -> list[str]:
        """Return the part directories of a stored table, oldest first."""
        return [f"{self.root}/{name}/{part}" for part in self.layout[name]["parts"]]

    def superseded_paths(self) -> list[str]:
        """Return the part directories needed only by earlier versions, for use in snapshot expiration."""
        parts = (
            f"{name}/{part}"
            for name in self.layout
            for part in Folder(self.spark, f"{self.root}/{name}").names()
        )
        # A part with a higher version may belong to an in-progress commit.
        candidate_paths = (
            f"{self.root}/{part}"
            for part in parts
            if _parse_part_version(part) <= self.version
        )
        return sorted(set(candidate_paths).difference(*map(self.paths, self.layout)))

    def commit(self, changes: Mapping[str, Change], **notes: Any) -> "Snapshot":
        """Apply changes to multiple tables atomically and return the new snapshot."""
        return self.prepare(changes).publish(**notes)

    def prepare(self, changes: Mapping[str, Change]) -> "Snapshot":
        """Stage the changes without making them visible to readers. The result can be read and published."""
        writes = [
            partial(self._write, name, change) for name, change in changes.items()
        ]
        return replace(
            self,
            layout={
                **self.layout,
                **dict(zip(changes, run_concurrently(self.spark, writes))),
            },
        )

    def publish(self, **notes: Any) -> "Snapshot":
        """Publish this snapshot as the next version. `notes` is JSON metadata stored in the manifest."""
        manifest = {
            "version": self.version + 1,
            "layout": self.layout,
            "notes": {**self.notes, **notes},
        }
        _manifest_folder(self.spark, self.root).create_text(
            _manifest_name(manifest["version"]), json.dumps(manifest)
        )
        return replace(self, **manifest)

    def _buckets(self, name: str) -> BucketSpec | None:
        stored_spec = self.layout.get(name, {}).get("buckets")
        return stored_spec and BucketSpec(*stored_spec)

    def _sources(self, name: str) -> dict[str, tuple[StructType, list[str]]]:
        """Return the schema and paths for each placeholder in `_merge_sql`."""
        paths = self.paths(name)
        if not self.layout[name]["key"]:
            return {"base": (self.schema(name), paths)}
        entry_schema = (
            self.schema(name).add("_removed", "boolean").add("_version", "long")
        )
        return {
            "base": (self.schema(name), paths[:1]),
            "entries": (entry_schema, paths[1:]),
        }

    def _scan(self, name: str, schema: StructType, paths: list[str]) -> DataFrame:
        if self._buckets(name):
            return self.spark.sql(self._relation(name, schema, paths))
        return self.spark.read.schema(schema).parquet(*paths)

    def _relation(self, name: str, schema: StructType, paths: list[str]) -> str:
        if buckets := self._buckets(name):
            return buckets.relation(self.spark, schema, paths)
        selects = (
            f"SELECT {', '.join(schema.names)} FROM parquet.`{path}`" for path in paths
        )
        return f"({' UNION ALL '.join(selects)})"

    def _merge_sql(self, name: str) -> str:
        """Build the merge-on-read query: unchanged `{base}` rows plus the latest `{entries}` row per key, unless deleted."""
        key = self.layout[name]["key"]
        flags = self.layout[name].get("flags", {})
        buckets = self._buckets(name)

        def build_projection(version: str) -> str:
            flag_template = "CASE WHEN {0} IS NOT NULL THEN {0} OR {1} < {2} END AS {0}"
            columns = self.schema(name).names
            return ", ".join(
                (
                    flag_template.format(column, version, flags[column])
                    if column in flags
                    else column
                )
                for column in columns
            )

        if not key:
            return f"SELECT {build_projection('0')} FROM {{base}}"
        hint = "/*+ SHUFFLE_HASH(newer) */" if buckets else ""
        join_condition = join_condition_sql(
            "older", "newer", key, buckets and buckets.column
        )
        needs_dedup = len(self.paths(name)) > 2
        version_rank = (
            f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY _version DESC)"
            if needs_dedup
            else "1"
        )
        return f"""
            SELECT {hint} {build_projection("0")} FROM {{base}} older ANTI JOIN {{entries}} newer ON {join_condition}
            UNION ALL
            SELECT {build_projection("_version")} FROM (SELECT *, {version_rank} AS _age FROM {{entries}}) WHERE _age = 1 AND NOT _removed
        """

    def _write(self, name: str, change: Change) -> dict[str, Any]:
        """Write one change and return the table's new manifest entry.

        An append or upsert writes only its own rows, so its cost does not grow with the table.
        """
        if isinstance(change, DataFrame):
            return self._write_base(name, change)
        entry = self.layout.get(name)
        if isinstance(change, SetFlag):
            if not entry:
                return self._write_base(name, change.apply(self[name]))
            return {
                **entry,
                "flags": {**entry.get("flags", {}), change.column: self.version + 1},
            }

        key = list(change.key) if isinstance(change, Upsert) else []
        rows = (
            change.entries().withColumn("_version", lit(self.version + 1).cast("long"))
            if key
            else change.rows
        )
        if self._can_extend(name, key, change.bucket_by):
            return {
                **entry,
                "parts": [
                    *entry["parts"],
                    self._write_part(name, rows, self._buckets(name)),
                ],
                "key": key,
            }
        if not change.bucket_by:
            return self._write_base(
                name, change.apply(self[name]) if name in self else change.rows
            )

        # Keep the current bucket count unless the session now uses more shuffle partitions.
        current_buckets = self._buckets(name)
        buckets = BucketSpec(
            change.bucket_by,
            max(
                current_buckets.count if current_buckets else 1,
                get_shuffle_partitions(self.spark),
            ),
        )
        if name not in self:
            return self._write_base(name, change.rows, buckets)
        compact = partial(
            self._write_base,
            name,
            self[name],
            buckets,
            is_arranged=buckets == current_buckets,
        )
        entry, part = run_concurrently(
            self.spark, [compact, partial(self._write_part, name, rows, buckets)]
        )
        return {**entry, "parts": [*entry["parts"], part], "key": key}

    def _write_base(
        self,
        name: str,
        rows: DataFrame,
        buckets: BucketSpec | None = None,
        is_arranged: bool = False,
    ) -> dict[str, Any]:
        part = self._write_part(name, rows, buckets, is_arranged)
        return {
            "schema": rows.schema.toNullable().jsonValue(),
            "parts": [part],
            "key": [],
            "buckets": buckets,
        }

    def _write_part(
        self,
        name: str,
        rows: DataFrame,
        buckets: BucketSpec | None,
        is_arranged: bool = False,
    ) -> str:
        part = f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        if buckets:
            buckets.write(
                rows if is_arranged else buckets.arrange(rows),
                f"{self.root}/{name}/{part}",
            )
        else:
            rows.write.parquet(f"{self.root}/{name}/{part}", compression=TABLE_CODEC)
        return part

    def _can_extend(self, name: str, key: list[str], bucket_by: str | None) -> bool:
        """Check that the table has the requested bucketing, is below the part limit, and its delta parts use the same key."""
        entry = self.layout.get(name)
        buckets = self._buckets(name)
        # Appended rows have no version, so an earlier SetFlag would incorrectly apply to them too.
        if (
            not entry
            or (entry.get("flags") and not key)
            or (bucket_by and bucket_by != (buckets and buckets.column))
        ):
            return False
        num_parts = len(entry["parts"])
        max_parts = MAX_PARTS if key else MAX_APPENDED_PARTS
        return num_parts == 1 or (num_parts < max_parts and entry["key"] == key)


def join_condition_sql(
    left: str, right: str, key: Sequence[str], bucket_by: str | None
) -> str:
    """Build a SQL condition matching two aliases on `key`, with `bucket_by`, if set, as the only equi-join key.

    Otherwise Spark would shuffle a bucketed table by the full key.
    """
    equals_template = "{0}.{2} = {1}.{2}"
    between_template = "{0}.{2} BETWEEN {1}.{2} AND {1}.{2}"
    return " AND ".join(
        (equals_template if bucket_by in (None, name) else between_template).format(
            left, right, name
        )
        for name in key
    )


def open_store(
    spark: SparkSession,
    root: str,
    initial: Mapping[str, DataFrame] | None = None,
    version: int | None = None,
) -> Snapshot:
    """Load the latest snapshot under `root`, or the given `version`.

    `initial` provides the content of tables that no commit has written yet.
    """
    manifest_dir = _manifest_folder(spark, root)
    names = [_manifest_name(version)] if version else manifest_dir.names()
    manifest = json.loads(manifest_dir.read_text(names[-1])) if names else {}
    return Snapshot(spark, Folder(spark, root).path, initial or {}, **manifest)


def _manifest_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root}/manifests")


def _parse_part_version(part: str) -> float:
    """Parse the version from a part's path, or return infinity if the path is not a part."""
    match = re.search(r"/v(\d+)-[0-9a-f]{12}\Z", part)
    return int(match[1]) if match else math.inf


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
