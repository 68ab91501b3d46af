"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve the input columns. The first stage drops null, empty and short texts, and the second drops
duplicate rows. When run standalone, each stage handles these cases as documented by its operator.
"""

import argparse
import json
import uuid
from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from jobmart.llm import pieces
from jobmart.llm.decontamination import drop_contaminated
from jobmart.llm.jobs import PIECE_MODEL
from jobmart.llm.quality import Thresholds
from jobmart.llm.simhash import drop_near_duplicates
from jobmart.llm.substrings import deduplicate_substrings
from jobmart.llm.tables import read_corpus_table
from jobmart.llm.vocabularies import vocabulary_path
from jobmart.session import get_session
from jobmart.sources.files import Folder
from jobmart.workspace import materialize_as_table, scratch_folder, spread


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule or a per-language threshold calibrated on the labels."""
    docs = spread(docs)
    return Thresholds.calibrate(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update `n_chars`, and drop documents that this empties."""
    deduped_df = deduplicate_substrings(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("original.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return (
        deduped_df.where("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_in_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece tokens and their next-best alternatives."""
    return pieces.encode(docs, vocabulary_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("sentencepiece_encoding", encode_in_pieces),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table and write the result to `output_dir` or the shared directory.

    Each stage reads the previous stage's output from a Parquet table. These intermediate tables are deleted
    at the end unless `stages_dir` is set. In that case, rerunning on unchanged input tables resumes an
    interrupted run and skips the completed stages.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with (
        nullcontext(stages_dir) if stages_dir else scratch_folder(spark)
    ) as checkpoint_dir:
        for name, stage in intermediate_stages:
            docs = _load_or_compute_stage(
                spark, checkpoint_dir, name, sf_dir, partial(stage, spark, docs, sf_dir)
            )
        return materialize_as_table(final_stage(spark, docs, sf_dir), output_dir)


def _load_or_compute_stage(
    spark: SparkSession,
    path: str,
    name: str,
    sf_dir: str,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Load or compute a stage's output. Each attempt writes its own table; a manifest records the completed one."""
    folder = Folder(spark, path)
    source = Folder(spark, sf_dir).path
    manifest_name = f"{name}.json"
    if manifest_name not in folder.names():
        table = f"{name}-{uuid.uuid4().hex[:12]}"
        stage_df = materialize_as_table(compute(), f"{path}/{table}")
        folder.create_text(
            manifest_name, json.dumps({"source": source, "table": table})
        )
        return stage_df
    manifest = json.loads(folder.read_text(manifest_name))
    if manifest["source"] != source:
        raise ValueError(
            f"The stages in {path} were made from {manifest['source']}, not from {source}."
        )
    return spark.read.parquet(f"{path}/{manifest['table']}")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    parser.add_argument(
        "--stages-dir",
        help="a folder that keeps each stage's result, so that a stopped run resumes",
    )
    options = parser.parse_args()
    run(get_session(), options.data_dir, options.output_dir, options.stages_dir)
