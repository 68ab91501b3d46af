"""Parquet datasets bucketed by one column to avoid a shuffle when joining or grouping on it.

Spark only tracks bucketing metadata in its catalog. The tables registered here are external, hold no
state of their own, and are recreated in any session where they are missing.
"""

import hashlib
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobmart.functions.cleaning import string_literals_sql

DATABASE = "jobmart_buckets"

# Stored tables are mostly free text and hexadecimal keys, which Spark's default codec compresses poorly.
TABLE_CODEC = "zstd"


class BucketSpec(NamedTuple):
    """The column to hash-bucket by and the number of buckets per directory."""

    column: str
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket column so that each bucket is written as a single file."""
        return df.repartition(self.count, self.column)

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed Parquet to a new directory, sorting each file by the bucket column."""
        spark = df.sparkSession
        temp_table = f"{DATABASE}.draft_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        writer = df.write.bucketBy(self.count, self.column).sortBy(self.column)
        writer.saveAsTable(temp_table, "parquet", path=path, compression=TABLE_CODEC)
        spark.sql(f"DROP TABLE {temp_table}")

    def relation(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> str:
        """Register sibling directories as partitions of one bucketed table and return a subquery over them."""
        parent_dir = paths[0].rpartition("/")[0]
        table = f"{DATABASE}.t_{hashlib.sha256(repr((parent_dir, self, schema)).encode()).hexdigest()[:20]}"
        partition_locations = {
            string_literals_sql(path.rpartition("/")[2]): string_literals_sql(path)
            for path in paths
        }
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}, _folder STRING) USING parquet PARTITIONED BY (_folder)
            CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.count} BUCKETS LOCATION {string_literals_sql(parent_dir)}
        """)
        partition_clauses = " ".join(
            f"PARTITION (_folder = {name}) LOCATION {path}"
            for name, path in partition_locations.items()
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_clauses}")
        return f"(SELECT * EXCEPT (_folder) FROM {table} WHERE _folder IN ({', '.join(partition_locations)}))"
