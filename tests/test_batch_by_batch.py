"""Compare the ELT run, which merges all batches at once, with a reference that loads and enriches them sequentially."""

import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from jobmart.plans import loading
from jobmart.plans.inputs import posting_feed, read_raw_tables
from jobmart.rules import DEFAULT_RULES, DEFAULT_SKILLS, FIELD_LIMITS, NULL_PLACEHOLDERS
from jobmart.schemas import POSTING_FIELDS
from jobmart.workflows.elt import EltRun, Stage
from tests.support import assert_same_rows, collect_dicts, read_rows, collect_tuples

MISSING_VALUES = {None, "", *NULL_PLACEHOLDERS}
COUNT_COLUMNS = (
    "rows_loaded",
    "inserted",
    "changed",
    "unchanged",
    "descriptions_processed",
    "pairs_extracted",
)


def is_valid_batch(batch):
    return len({row["job_id"] for row in batch} - MISSING_VALUES) == len(batch) and all(
        row["title"] not in MISSING_VALUES
        and row["work_type"] in {*MISSING_VALUES, *DEFAULT_RULES.work_types}
        and all(len(row[name] or "") <= limit for name, limit in FIELD_LIMITS.items())
        for row in batch
    )


def merge(jobs, batch, counts):
    for row in batch:
        existing = jobs.get(row["job_id"], {})
        fields = {name: row[name] for name in POSTING_FIELDS}
        is_unchanged = fields.items() <= existing.items()
        counts.update(
            [
                "rows_loaded",
                "unchanged" if is_unchanged else "changed" if existing else "inserted",
            ]
        )
        load_metadata = {
            "is_parsed": False,
            "ingested_at": row["fetched_at"],
            "batch_id": row["batch_id"],
        }
        jobs[row["job_id"]] = {
            **fields,
            **load_metadata,
            "times_loaded": existing.get("times_loaded", 0) + 1,
        }


def enrich(jobs, pairs, counts):
    for job in (job for job in jobs.values() if job["is_parsed"] is False):
        words = re.findall(r"\w+", (job["job_description"] or "").lower())
        extracted_pairs = {
            (job["job_id"], skill) for skill in DEFAULT_SKILLS if skill.lower() in words
        }
        pairs.update(extracted_pairs)
        job["is_parsed"] = True
        counts.update(descriptions_processed=1, pairs_extracted=len(extracted_pairs))


@pytest.fixture(
    scope="module",
    params=["sample_dir", pytest.param("awkward_dir", marks=pytest.mark.exhaustive)],
)
def one_by_one(request):
    data_dir = request.getfixturevalue(request.param)
    jobs = {
        row["job_id"]: {**row, "batch_id": None, "times_loaded": 0}
        for row in read_rows(data_dir, "raw_jobs")
    }
    pairs = {
        (row["job_id"], row["skill_name"]) for row in read_rows(data_dir, "job_skills")
    }
    batches, log = defaultdict(list), []
    for row in read_rows(data_dir, "posting_feed"):
        batches[row["batch_id"]].append(row)
    for batch_id, batch in sorted(batches.items()):
        accepted, counts = is_valid_batch(batch), Counter()
        if accepted:
            merge(jobs, batch, counts)
            enrich(jobs, pairs, counts)
        log.append(
            {"batch_id": batch_id, "accepted": accepted}
            | {name: counts[name] for name in COUNT_COLUMNS}
        )
    assert {entry["accepted"] for entry in log} == {True, False}
    return SimpleNamespace(
        data_dir=data_dir, jobs=list(jobs.values()), pairs=pairs, log=log
    )


def test_raw_tables_match_sequential_load(spark, one_by_one, tmp_path):
    run = EltRun(
        posting_feed(spark, one_by_one.data_dir),
        *read_raw_tables(spark, one_by_one.data_dir),
        str(tmp_path)
    )
    run.start(Stage.ENRICHED)
    assert_same_rows(collect_dicts(run.raw()["raw_jobs"]), one_by_one.jobs)
    assert set(collect_tuples(run.raw()["job_skills"])) == one_by_one.pairs


def test_batch_load_counts_match_sequential_load(spark, one_by_one):
    assert_same_rows(
        collect_dicts(loading.batch_load_counts(spark, one_by_one.data_dir)),
        one_by_one.log,
    )
