"""Register tables and views in the Spark catalog for SQL users and reporting tools."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from jobmart.functions.cleaning import string_literals_sql
from jobmart.sources.store import Snapshot

RELEASE_POINTER = "current_release"


def create_namespace(snapshot: Snapshot, name: str) -> None:
    """Create a database under the store's root directory if it does not exist."""
    location = string_literals_sql(f"{snapshot.root}/namespaces/{name}")
    snapshot.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")


def release_tables(snapshot: Snapshot, names: Sequence[str], namespace: str) -> None:
    """Atomically publish stored tables to `namespace`. Each table must have exactly one data path.

    The tables are registered as external tables in an immutable release database. The views in
    `namespace` read from the release named by the single-row `RELEASE_POINTER` view. They are
    first redefined as a union of the old and new releases, so the pointer swap is the only
    change visible to readers. The optimizer prunes the inactive branch.
    """
    spark = snapshot.spark
    paths = {name: path for name in names for (path,) in [snapshot.paths(name)]}
    new_release = f"{namespace}_{hashlib.sha256(repr(paths).encode()).hexdigest()[:10]}"
    current_release = get_current_release(spark, namespace)
    pointer_view = f"{namespace}.{RELEASE_POINTER}"
    if current_release == new_release:
        return
    for database in (namespace, new_release):
        create_namespace(snapshot, database)
    if current_release is None:
        create_or_replace_view(spark, pointer_view, "SELECT '' AS name")
    for name, path in paths.items():
        schema_ddl = snapshot.schema(name).toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {new_release}.{name} ({schema_ddl}) USING parquet LOCATION {string_literals_sql(path)}"
        )
        releases = (
            [current_release, new_release]
            if current_release
            and spark.catalog.tableExists(f"{current_release}.{name}")
            else [new_release]
        )
        branches = (
            f"SELECT * FROM {release}.{name} WHERE (SELECT name FROM {pointer_view}) = '{release}'"
            for release in releases
        )
        create_or_replace_view(
            spark, f"{namespace}.{name}", " UNION ALL ".join(branches)
        )
    create_or_replace_view(spark, pointer_view, f"SELECT '{new_release}' AS name")


def get_current_release(spark: SparkSession, namespace: str) -> str | None:
    """Return the active release database for `namespace`, if any. Use it to pin queries to one release."""
    pointer_view = f"{namespace}.{RELEASE_POINTER}"
    return (
        spark.table(pointer_view).first().name
        if spark.catalog.tableExists(pointer_view)
        else None
    )


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a permanent view. An existing view is altered in place so it stays available."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def get_relation_type(spark: SparkSession, name: str) -> str:
    """Return the relation's type in the catalog: 'view' or 'table'."""
    return "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
