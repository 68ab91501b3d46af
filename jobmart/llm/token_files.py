"""Write a tokenized corpus to seekable Zstandard files, and read back all or selected documents.

Each task attempt writes its files (see `seekable`) under unique names. Spark then commits a Parquet
manifest for the successful attempts, and only the files listed in it are part of the corpus.
"""

import io
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from jobmart.llm.arrays import lengths_to_offsets, to_list_array
from jobmart.llm.batches import blocks, configure_python_workers
from jobmart.llm.byte_pairs import Encoder
from jobmart.llm.seekable import TokenFile, TokenFileWriter
from jobmart.llm.vocabularies import VocabularyFile
from jobmart.sources.files import Folder, TaskFolder

MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
TOKENS_PER_FILE = 2**27

_BLOCK_BYTES = 4 * 2**20
_TOKENS_PER_BATCH = 2**20
_DOCUMENTS_PER_FILE = 2**19
_MANIFEST_ARROW_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(MANIFEST_SCHEMA.split()[2::2], pa.int64())
)

_Document = tuple[int | None, np.ndarray]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id` to each, write them to `path` and return the manifest.

    Documents are sorted by ascending id, both within files and across file names. The writer rolls over
    to a new file on reaching `tokens_per_file`. The write fails if `path` already contains a manifest.

    Null or empty text is encoded as just `end_id`, and long texts are never split across frames. Null ids
    sort first. Rows with duplicate ids are all written, ordered by text hash. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    configure_python_workers(spark)
    folder = Folder(spark, path).create().for_tasks()
    vocabulary = VocabularyFile.read(spark, tokenizer_path)
    texts_df = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("tie"), "text"
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    sorted_df = sorted_df.select("doc_id", make_valid_utf8("text").alias("text"))
    manifest_df = sorted_df.mapInArrow(
        partial(_write_files, folder, vocabulary, end_id, tokens_per_file),
        MANIFEST_SCHEMA,
    )
    manifest_df.write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one `MANIFEST_SCHEMA` row per file and add `start`, the total token count of all preceding files."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return manifest_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read the stored documents as (doc_id, start, ids, ids_crc32), optionally filtered to `doc_ids`.

    `start` is the document's token offset in the corpus, and `ids_crc32` is the CRC-32 of its token ids
    as little-endian 32-bit integers. Files whose id range contains no requested id are skipped, and only
    the requested frames are read. A frame checksum mismatch fails the job.
    """
    configure_python_workers(spark)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )
    manifest_df = read_manifest(spark, path)
    read_fn = partial(_read_files, Folder(spark, path).for_tasks(), requested_ids)
    files_df = manifest_df.repartition(max(1, manifest_df.count()))
    return files_df.mapInArrow(
        read_fn, "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint"
    )


@cache
def _load_encoder(vocabulary: VocabularyFile) -> Encoder:
    return Encoder(vocabulary.content)


def _encode_documents(
    encoder: Encoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[_Document]:
    for batch in batches:
        for block in blocks(batch["text"], _BLOCK_BYTES):
            token_ids, bounds = encoder.encode(batch["text"][block])
            for doc_id, (start, end) in zip(
                batch["doc_id"][block].to_pylist(), itertools.pairwise(bounds.tolist())
            ):
                yield doc_id, np.append(token_ids[start:end], np.int32(end_id))


def _write_files(
    folder: TaskFolder,
    vocabulary: VocabularyFile,
    end_id: int,
    tokens_per_file: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _load_encoder(vocabulary)
    documents = _encode_documents(encoder, end_id, batches)
    for file_idx, first_document in enumerate(documents):
        file_name = f"tokens-{TaskContext.get().partitionId():07d}-{file_idx:06d}-{uuid.uuid4().hex[:12]}.zst"
        with folder.write(file_name) as stream:
            writer = TokenFileWriter(stream, max(encoder.largest_id, end_id))
            for document in itertools.chain([first_document], documents):
                writer.add(*document)
                if (
                    writer.n_tokens >= tokens_per_file
                    or len(writer.doc_ids) == _DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        entry = (
            file_name,
            writer.doc_ids[0],
            writer.doc_ids[-1],
            len(writer.doc_ids),
            writer.n_tokens,
        )
        yield pa.record_batch([[value] for value in entry], _MANIFEST_ARROW_SCHEMA)


def _read_files(
    folder: TaskFolder, wanted: np.ndarray | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        if wanted is None:
            with io.BufferedReader(folder.open(entry["file"]), _BLOCK_BYTES) as stream:
                file = TokenFile(stream)
                yield from _read_frames(file, range(len(file)), entry["start"])
        elif (
            ids_in_range := _filter_ids_in_range(
                wanted, entry["first_doc_id"], entry["last_doc_id"]
            )
        ).size:
            with folder.open(entry["file"]) as stream:
                file = TokenFile(stream)
                yield from _read_frames(
                    file,
                    itertools.chain(*map(file.frames_of, ids_in_range)),
                    entry["start"],
                )


def _filter_ids_in_range(
    sorted_ids: np.ndarray, first_id: int | None, last_id: int | None
) -> np.ndarray:
    """Return the `sorted_ids` within a file's inclusive id range. Null bounds sort before all ids."""
    low = 0 if first_id is None else np.searchsorted(sorted_ids, first_id)
    return sorted_ids[
        low : 0 if last_id is None else np.searchsorted(sorted_ids, last_id, "right")
    ]


def _read_frames(
    file: TokenFile, frames: Iterable[int], file_start: int
) -> Iterator[pa.RecordBatch]:
    for _, group in itertools.groupby(
        frames, lambda frame: file.starts[frame] // _TOKENS_PER_BATCH
    ):
        batch_frames = list(group)
        tokens = [file.tokens(frame).astype("<i4") for frame in batch_frames]
        yield pa.record_batch(
            {
                "doc_id": pa.array(map(file.doc_id, batch_frames), pa.int64()),
                "start": file_start + file.starts[batch_frames],
                "ids": to_list_array(
                    lengths_to_offsets(list(map(len, tokens))), np.concatenate(tokens)
                ),
                "ids_crc32": pa.array(map(zlib.crc32, tokens), pa.int64()),
            }
        )
