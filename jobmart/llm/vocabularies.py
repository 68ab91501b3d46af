"""Locate tokenizer files and broadcast them to the executors."""

import hashlib
import os
from dataclasses import dataclass, field

from pyspark import Broadcast
from pyspark.sql import SparkSession


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class VocabularyFile:
    """A broadcast tokenizer file. Instances compare by content hash, so workers can use them as cache keys."""

    digest: str
    _shared: Broadcast = field(compare=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "VocabularyFile":
        """Read a local file on the driver and broadcast it. The file does not need to exist on the executors."""
        with open(path, "rb") as file:
            content = file.read()
        return cls(
            hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)
        )

    @property
    def content(self) -> bytes:
        """The file contents as bytes."""
        return self._shared.value
