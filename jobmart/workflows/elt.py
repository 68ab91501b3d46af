"""End-to-end ELT pipeline: land, validate and merge new batches, extract skills, rebuild and test the marts.

Each stage ends with a single commit that records the stage name. To resume an interrupted run, run it
again: it continues from the next stage and skips batches that are already in the batch log.

    <output>/landing     each batch as gzipped CSV
    <output>/quality     each batch's JSON report
    <output>/raw         raw_jobs, job_skills, batch_log and unparsed_versions
    <output>/analytics   the five marts and assertion_results
"""

from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    format_string,
    lit,
    max_by,
    when,
    zeroifnull,
)

from jobmart.operators import merging
from jobmart.operators.matching import PAIR_KEY, Matcher, match_keywords
from jobmart.operators.skew import SizedTable, lookup_join, sieve
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.sources.landing import batch_names, land_batches, read_batches
from jobmart.sources.store import Append, Change, Snapshot, open_store
from jobmart.workflows.enrichment import (
    MARK_PARSED,
    append_new_job_skills,
    get_pending_jobs,
)
from jobmart.workflows.loading import build_jobs_upsert
from jobmart.workflows.publishing import Namespaces, refresh_marts
from jobmart.workflows.validation import save_batch_reports
from jobmart.workspace import run_concurrently

DESCRIPTION_COLUMNS = ("job_id", "job_description")


class Stage(str, Enum):
    """Commit points for the raw tables, in execution order."""

    MERGED = "merged"
    PAIRS_STORED = "pairs_stored"
    ENRICHED = "enriched"


@dataclass(frozen=True)
class EltRun:
    """An ELT run for one output folder. `raw_jobs` and `job_skills` hold the initial state before the first run."""

    feed: DataFrame
    raw_jobs: DataFrame
    job_skills: DataFrame
    output_dir: str
    rules: QualityRules = DEFAULT_RULES
    matcher: Matcher = match_keywords
    namespaces: Namespaces | None = None
    landing_codec: str = "gzip"

    def raw(self) -> Snapshot:
        """Return the current raw tables. Each job includes its latest `batch_id` and its `times_loaded`.

        The commit notes `descriptions_processed` and `pairs_found` hold the counts from the latest enrichment.
        """
        jobs = merging.with_null_delivery_key(self.raw_jobs, "batch_id").withColumn(
            "times_loaded", lit(0).cast("bigint")
        )
        initial_tables = {"raw_jobs": jobs, "job_skills": self.job_skills}
        return open_store(
            self.feed.sparkSession, f"{self.output_dir}/raw", initial_tables
        )

    def analytics(self) -> Snapshot:
        """Return the current marts. The commit note `passed` holds the assertion outcome of the last completed run."""
        return open_store(self.feed.sparkSession, f"{self.output_dir}/analytics")

    def start(self, stop_after: Stage | None = None) -> None:
        """Run the remaining stages, optionally stopping once the `stop_after` stage has committed."""
        raw = self.raw()
        # Finish enriching an interrupted run's merge before new batches can overwrite its descriptions.
        for step in (
            self._store_pairs,
            self._flag_jobs,
            self._merge_new_batches,
            self._store_pairs,
            self._flag_jobs,
        ):
            previous, raw = raw, step(raw)
            if raw is not previous and raw.notes["stage"] == stop_after:
                return
        refresh_marts(raw, self.analytics(), self.namespaces)

    def _merge_new_batches(self, raw: Snapshot) -> Snapshot:
        batches_df = batch_names(self.feed)
        if "batch_log" in raw:
            batches_df = batches_df.join(raw["batch_log"], "batch_id", "left_anti")
        new_batches = SizedTable.of(batches_df, lowest=F.min("batch_id"))
        if new_batches.is_empty:
            return raw

        landing_zone = f"{self.output_dir}/landing"
        land_new_batches = partial(
            land_batches,
            self.feed,
            landing_zone,
            names=new_batches,
            codec=self.landing_codec,
        )
        landing_path, decisions = run_concurrently(
            raw.spark, [land_new_batches, partial(self._judge, new_batches)]
        )
        batch_path = format_string("%s/batch_id=%d", lit(landing_path), "batch_id")
        save_batch_reports(
            decisions.rows.withColumn("path", batch_path), f"{self.output_dir}/quality"
        )
        log_changes = {
            "batch_log": Append(decisions.rows.select(*merging.BATCH_LOG_COLUMNS))
        }
        accepted_ids = sorted(decisions.metrics["accepted"])
        if not accepted_ids:
            return raw.commit(log_changes, stage=Stage.ENRICHED)

        # Landed files hold only the posting fields, so each row's fetch time comes from the feed.
        load_metadata = merging.accepted_feed_rows(self.feed, decisions)
        changes = _merge_changes(
            raw["raw_jobs"], self._landed(accepted_ids), load_metadata, accepted_ids[0]
        )
        merge_notes = {
            "merged_batches": accepted_ids,
            "merged_rows": decisions.metrics["accepted_rows"],
        }
        return raw.commit(changes | log_changes, stage=Stage.MERGED, **merge_notes)

    def _judge(self, batches: SizedTable) -> SizedTable:
        """Validate `batches` directly from the feed, since landing is lossless and the feed supports column pruning."""
        recent_feed = self.feed.where(col("batch_id") >= batches.metrics["lowest"])
        decisions = merging.evaluate_batches(
            lookup_join(recent_feed, batches, ["batch_id"], "left_semi"), self.rules
        )
        accepted_id, accepted_row_count = (
            when(col("accepted"), col(name)) for name in ("batch_id", "row_count")
        )
        return SizedTable.of(
            decisions,
            accepted=collect_set(accepted_id),
            accepted_rows=F.sum(accepted_row_count),
        )

    def _landed(self, batch_ids: list[int]) -> DataFrame:
        return read_batches(
            self.feed.sparkSession, f"{self.output_dir}/landing", batch_ids=batch_ids
        )

    def _store_pairs(self, raw: Snapshot) -> Snapshot:
        """Extract and store skills for every job version in the merged landing files and for the existing backlog."""
        if raw.notes.get("stage") != Stage.MERGED:
            return raw
        merged_ids = raw.notes["merged_batches"]
        pending_jobs = get_pending_jobs(raw["raw_jobs"]).where(
            col("batch_id").isNull() | ~col("batch_id").isin(merged_ids)
        )
        backlog = pending_jobs.select(*DESCRIPTION_COLUMNS).union(
            raw["unparsed_versions"]
        )
        pairs = (
            self.matcher(
                backlog.union(self._landed(merged_ids).select(*DESCRIPTION_COLUMNS))
            )
            .select(*PAIR_KEY)
            .distinct()
        )
        extracted_pairs, backlog_count = run_concurrently(
            raw.spark, [partial(SizedTable.of, pairs, pairs=count("*")), backlog.count]
        )
        counts = {
            "descriptions_processed": backlog_count + raw.notes["merged_rows"],
            "pairs_found": extracted_pairs.metrics["pairs"],
        }
        return raw.commit(
            {"job_skills": append_new_job_skills(raw, extracted_pairs)},
            stage=Stage.PAIRS_STORED,
            **counts,
        )

    def _flag_jobs(self, raw: Snapshot) -> Snapshot:
        if raw.notes.get("stage") != Stage.PAIRS_STORED:
            return raw
        changes = {
            "raw_jobs": MARK_PARSED,
            "unparsed_versions": raw["unparsed_versions"].limit(0),
        }
        return raw.commit(changes, stage=Stage.ENRICHED)


def _merge_changes(
    raw_jobs: DataFrame,
    landed_df: DataFrame,
    load_metadata: DataFrame,
    first_batch: int,
) -> dict[str, Change]:
    """Build the changes that merge several batches at once, equivalent to merging and enriching them sequentially.

    Sequential processing would parse every accepted version before the next overwrote it, as well as every
    stored pending job not overwritten by the first batch. The former remain in the landed files, and the
    latter are saved to `unparsed_versions`. Each job's latest version is selected from the narrow `load_metadata`
    of the accepted rows, so descriptions are joined only once, on the bucketing column. If that selection
    is too large to broadcast, superseded versions are pre-filtered before the shuffle.
    """
    load_stats = load_metadata.groupBy("job_id").agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        max_by("ingested_at", "batch_id").alias("ingested_at"),
        count("*").alias("loads"),
    )
    state_columns = {
        "times_loaded": col("loads") + zeroifnull("times_loaded"),
        "is_parsed": lit(False),
    }
    load_stats = SizedTable.of(
        load_stats.join(
            raw_jobs.select("job_id", "times_loaded"), "job_id", "left"
        ).withColumns(state_columns)
    )

    pending_jobs = get_pending_jobs(raw_jobs)
    replaced_later = load_stats.where(col("first_batch") > first_batch)
    if not load_stats.is_small:
        landed_df = sieve(
            landed_df,
            load_stats.rows.selectExpr("job_id", "bigint(last_batch) AS batch_id"),
        )
        pending_jobs = sieve(pending_jobs, replaced_later.rows.select("job_id"))
    latest_jobs = landed_df.join(load_stats.hashed(), "job_id").where(
        "batch_id >= last_batch"
    )
    backlog = pending_jobs.join(replaced_later.hashed(), "job_id", "left_semi")
    return {
        "raw_jobs": build_jobs_upsert(latest_jobs.select(*raw_jobs.columns)),
        "unparsed_versions": backlog.select(*DESCRIPTION_COLUMNS),
    }
