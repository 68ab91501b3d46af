"""Surrogate keys and fingerprints.

Each surrogate key is a function of the natural key, so every mart can derive it without a lookup.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, sha2, unhex

from jobmart.schemas import LOCATION_FIELDS


@dataclass(frozen=True)
class KeyGenerator:
    """Generates the four star schema keys by applying `encode` to a row's natural keys."""

    encode: Callable[[Column], Column]

    def job(self) -> Column:
        """Derive `job_key` from `job_id`."""
        return self.encode(col("job_id")).alias("job_key")

    def company(self) -> Column:
        """Derive `company_key` from `company_name`."""
        return self.encode(col("company_name")).alias("company_key")

    def skill(self) -> Column:
        """Derive `skill_key` from `skill_name`."""
        return self.encode(col("skill_name")).alias("skill_key")

    def location(self) -> Column:
        """Derive `location_key`. Locations whose fields concatenate with '-' to the same string share a key."""
        parts = (coalesce(name, lit("")) for name in LOCATION_FIELDS)
        return self.encode(concat_ws("-", *parts)).alias("location_key")


# Published marts use MD5 keys. Marts that only feed one report can join on the natural keys,
# which need no hashing and compress far better in a shuffle.
MD5_KEYS = KeyGenerator(md5)
NATURAL_KEYS = KeyGenerator(lambda value: value)


def fingerprint(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest for comparing long texts without shuffling them."""
    return unhex(sha2(text, 256))
