"""Evaluate the models on held-out jobs against independently computed baselines."""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from jobmart.plans import modelling_sql, predictions
from jobmart.rules import DEFAULT_SKILLS
from jobmart.sources.store import open_store
from tests.support import (
    collect_dicts,
    pairs,
    read_rows,
    run_sql,
    stored,
    collect_tuples,
)

APRIL, MAY = date(2026, 4, 1), date(2026, 5, 4)
WORK_TYPES = ("Remote", "Hybrid", "Onsite")


def read_staged_jobs(data_dir):
    """Return staged jobs by ID, with a `skills` set and `pay` (the salary midpoint if both bounds are positive)."""
    jobs = {
        job["job_id"]: {**job, "skills": set()}
        for job in run_sql(modelling_sql.STAGED_JOBS, data_dir).to_pylist()
    }
    for job_skill in read_rows(data_dir, "job_skills"):
        if job_skill["job_id"] in jobs:
            jobs[job_skill["job_id"]]["skills"] |= {
                job_skill["skill_name"].strip(" ")
            } - {""}
    for job in jobs.values():
        bounds = [job["salary_min"] or 0, job["salary_max"] or 0]
        job["pay"] = float(sum(bounds)) / 2 if min(bounds) > 0 else None
        job["is_recent"] = (job["posted_date"] or date.min) >= APRIL
    return jobs


def assign_split(job, label):
    return "unlabelled" if label is None else "test" if job["is_recent"] else "train"


def read_saved_scores(spark, output_dir):
    (scores,) = collect_dicts(open_store(spark, str(output_dir))["model_scores"])
    return scores["test_jobs"], scores["model"], scores["baseline"]


def test_predicts_positive_salary_for_every_job(spark, any_dir):
    rows = collect_dicts(predictions.learned_salary_imputation(spark, any_dir))
    expected = [
        (job_id, assign_split(job, job["pay"]), job["pay"])
        for job_id, job in read_staged_jobs(any_dir).items()
    ]
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(expected)
    assert all(0 < row["predicted_midpoint"] < math.inf for row in rows)


def test_salary_model_beats_title_median_baseline(spark, sample_dir, tmp_path):
    jobs = read_staged_jobs(sample_dir)
    train_salaries = defaultdict(list)
    for job in (
        job for job in jobs.values() if assign_split(job, job["pay"]) == "train"
    ):
        train_salaries[job["title"]].append(job["pay"])
        train_salaries[None].append(job["pay"])
    medians = {title: median(values) for title, values in train_salaries.items()}

    predictions_df = predictions.learned_salary_imputation(
        spark, sample_dir, str(tmp_path)
    )
    test_rows = collect_dicts(predictions_df.where("data_split = 'test'"))
    baseline_preds = [
        medians.get(jobs[row["job_id"]]["title"], medians[None]) for row in test_rows
    ]
    baseline_error = median(
        abs(pred / row["actual_midpoint"] - 1)
        for pred, row in zip(baseline_preds, test_rows)
    )
    model_error = median(
        abs(row["predicted_midpoint"] / row["actual_midpoint"] - 1) for row in test_rows
    )
    assert model_error <= 0.7 * baseline_error
    assert read_saved_scores(spark, tmp_path) == pytest.approx(
        (len(test_rows), model_error, baseline_error)
    )


def test_predicts_work_type_for_every_job(spark, any_dir):
    rows = collect_dicts(predictions.learned_work_type(spark, any_dir))
    labels = [
        (job, job["work_type"] if job["work_type"] in WORK_TYPES else None)
        for job in read_staged_jobs(any_dir).values()
    ]
    expected = [
        (job["job_id"], assign_split(job, label), label) for job, label in labels
    ]
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(expected)
    assert all(row["predicted_work_type"] in WORK_TYPES for row in rows)


def test_work_type_model_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    rows = collect_dicts(
        predictions.learned_work_type(spark, sample_dir, str(tmp_path))
    )
    majority_class = Counter(
        row["actual_work_type"] for row in rows if row["data_split"] == "train"
    ).most_common()[0][0]
    test_rows = [row for row in rows if row["data_split"] == "test"]
    baseline_accuracy = mean(
        row["actual_work_type"] == majority_class for row in test_rows
    )
    model_accuracy = mean(
        row["actual_work_type"] == row["predicted_work_type"] for row in test_rows
    )
    assert model_accuracy >= baseline_accuracy + 0.2
    assert read_saved_scores(spark, tmp_path) == pytest.approx(
        (len(test_rows), model_accuracy, baseline_accuracy)
    )


@pytest.mark.parametrize(
    ("job", "other_label"),
    [
        (predictions.learned_salary_imputation, {"salary_max": "99999"}),
        (predictions.learned_work_type, {"work_type": "Hybrid"}),
    ],
)
def test_held_out_labels_do_not_leak_into_training(spark, tables, job, other_label):
    def make_job(index, **overrides):
        title, work_type, salary = [
            ("home laptop", "Remote", "900"),
            ("canteen desk", "Onsite", "300"),
        ][index % 2]
        defaults = {
            "title": title,
            "work_type": work_type,
            "salary_max": salary,
            "posted_date": "2026-01-05",
        }
        return stored(f"j{index:03d}", **(defaults | overrides))

    def fit_predict(**test_labels):
        test_jobs = [
            make_job(i, posted_date="2026-04-01", **test_labels) for i in range(60, 200)
        ]
        result_df = job(spark, tables(raw_jobs=[*map(make_job, range(60)), *test_jobs]))
        return [row[-1] for row in collect_tuples(result_df)]

    original_preds = fit_predict()
    assert original_preds[-2] != original_preds[-1]
    assert fit_predict(**other_label) == pytest.approx(original_preds)


def test_rare_category_affects_prediction_at_high_cardinality(spark, tables):
    defaults = {"posted_date": "2026-01-05"}
    jobs = [
        stored(f"j{n}", company_name=f"Firm {n % 600}", **defaults)
        for n in range(600 * 7)
    ]
    jobs += [
        stored(f"k{n}", company_name="Rare", salary_max="500", **defaults)
        for n in range(4)
    ]
    jobs += [stored("x", company_name="Rare"), stored("y", company_name="Unseen")]
    predictions_df = predictions.learned_salary_imputation(spark, tables(raw_jobs=jobs))
    (_, rare), (_, unseen) = collect_tuples(
        predictions_df.where("data_split = 'test'"), "job_id", "predicted_midpoint"
    )
    assert rare > 1.1 * unseen


def test_high_dimensional_salary_model_is_not_collected_to_driver(
    spark, tables, monkeypatch
):
    def fail_on_fit(*_):
        raise AssertionError("This solver collects a dense gradient on every step.")

    monkeypatch.setattr(LinearRegression, "fit", fail_on_fit)
    defaults = {"posted_date": "2026-01-05"}
    jobs = [
        stored(f"j{n}", company_name=f"Firm {n}", **defaults) for n in range(20_000)
    ]
    jobs += [
        stored(f"k{n}", company_name="Rare", salary_max="500", **defaults)
        for n in range(4)
    ]
    jobs += [
        stored("x", company_name="Rare"),
        stored("y", company_name="Unseen", salary_max="99999"),
    ]
    predictions_df = predictions.learned_salary_imputation(spark, tables(raw_jobs=jobs))
    (_, rare), (_, unseen) = collect_tuples(
        predictions_df.where("data_split = 'test'"), "job_id", "predicted_midpoint"
    )
    assert predictions_df.where(
        "predicted_midpoint BETWEEN 140 AND 300"
    ).count() == len(jobs)
    assert unseen == pytest.approx(150, rel=0.01)
    assert rare > 1.1 * unseen


def test_pay_factors_minimise_ridge_loss(spark, any_dir):
    groups = defaultdict(list)
    for job in (job for job in read_staged_jobs(any_dir).values() if job["pay"]):
        row = [
            *(skill in job["skills"] for skill in DEFAULT_SKILLS),
            math.log(job["pay"]),
        ]
        groups[job["title"], job["country"], job["currency"]].append(row)
    penalty = np.eye(18, 19)
    system = np.vstack(
        [penalty, *(np.array(rows) - np.mean(rows, axis=0) for rows in groups.values())]
    )
    coefficients = np.linalg.lstsq(system[:, :18], system[:, 18])[0]
    counts = [
        sum(row[i] for rows in groups.values() for row in rows) for i in range(18)
    ]
    expected = sorted(
        zip(
            DEFAULT_SKILLS,
            counts,
            (pytest.approx(factor, rel=1e-9) for factor in np.exp(coefficients)),
        )
    )
    assert collect_tuples(predictions.skill_pay_regression(spark, any_dir)) == expected


def cluster_costs(spark, data_dir):
    """Validate clusters against their centroids and return the sum of squared errors and a one-cluster baseline."""
    skills_by_job = {
        job_id: job["skills"]
        for job_id, job in sorted(read_staged_jobs(data_dir).items())
        if job["skills"]
    }
    rows = collect_tuples(predictions.role_clusters(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (job_id, len(skills)) for job_id, skills in skills_by_job.items()
    ]
    if not rows:
        return 0, 0
    vocab = sorted(set().union(*skills_by_job.values()))
    vectors = np.array(
        [
            [(name in skills) / math.sqrt(len(skills)) for name in vocab]
            for skills in skills_by_job.values()
        ]
    )
    labels, actual_distances = (np.array(column) for column in list(zip(*rows))[2:])
    distances = {
        label: ((vectors - vectors[labels == label].mean(0)) ** 2).sum(1)
        for label in set(labels)
    }

    assert set(labels) <= set(range(10))
    assert len(set(zip(map(frozenset, skills_by_job.values()), labels))) == len(
        set(map(frozenset, skills_by_job.values()))
    )
    assert actual_distances == pytest.approx(
        [distances[label][i] for i, label in enumerate(labels)], abs=1e-9
    )
    assert (
        np.mean(actual_distances <= np.min(list(distances.values()), axis=0) + 1e-9)
        >= 0.95
    )
    return actual_distances.sum(), ((vectors - vectors.mean(0)) ** 2).sum()


def test_role_clusters_beat_single_cluster_baseline(spark, sample_dir):
    model_cost, baseline_cost = cluster_costs(spark, sample_dir)
    assert model_cost <= 0.85 * baseline_cost


@pytest.mark.parametrize(
    "skills",
    [
        {},
        {"a": ["X"], "b": ["X "]},
        {"a": ["X"], "b": ["X", "Y"], "c": [" "], "gone": ["Z"]},
    ],
)
def test_role_clusters_with_fewer_skill_sets_than_clusters(spark, tables, skills):
    model_cost, _ = cluster_costs(
        spark, tables(raw_jobs=map(stored, "abc"), job_skills=pairs(**skills))
    )
    assert model_cost == pytest.approx(0)


def suggestion_hit_rates(spark, data_dir, output_dir):
    """Validate suggestions against brute-force scoring and return the model and baseline hit rates."""
    held_out, observed = {}, {}
    for job_id, job in read_staged_jobs(data_dir).items():
        if job["is_recent"] and len(job["skills"]) > 1:
            held_out[job_id] = min(
                job["skills"],
                key=lambda skill: hashlib.md5((job_id + skill).encode()).hexdigest(),
            )
        if job["skills"]:
            observed[job_id] = job["skills"] - {held_out.get(job_id)}
    cooccurrences = defaultdict(Counter)
    for skills in observed.values():
        for antecedent in (None, *skills):
            cooccurrences[antecedent].update(skills)
    popular = sorted(
        cooccurrences[None], key=lambda skill: (-cooccurrences[None][skill], skill)
    )

    def get_top_suggestions(skills):
        scores = Counter()
        for antecedent in (None, *skills):
            antecedent_count = (
                cooccurrences[antecedent][antecedent] if antecedent else len(observed)
            )
            scores |= {
                skill: count / (antecedent_count + 10)
                for skill, count in cooccurrences[antecedent].items()
            }
        return sorted(
            scores.keys() - skills, key=lambda skill: (-scores[skill], skill)
        )[:5]

    suggested = {
        job_id: get_top_suggestions(skills) for job_id, skills in observed.items()
    }
    assert collect_tuples(
        predictions.skill_suggestions(spark, data_dir, str(output_dir))
    ) == sorted(
        (job_id, rank, skill, held_out.get(job_id))
        for job_id, skills in suggested.items()
        for rank, skill in enumerate(skills, start=1)
    )
    model_hits = [skill in suggested[job_id] for job_id, skill in held_out.items()]
    baseline_hits = [
        skill in [name for name in popular if name not in observed[job_id]][:5]
        for job_id, skill in held_out.items()
    ]
    hit_rates = (mean(model_hits), mean(baseline_hits)) if held_out else (None, None)
    assert read_saved_scores(spark, output_dir) == pytest.approx(
        (len(held_out), *hit_rates)
    )
    return hit_rates


def test_suggestions_beat_popularity_baseline(spark, sample_dir, tmp_path):
    model_hit_rate, baseline_hit_rate = suggestion_hit_rates(
        spark, sample_dir, tmp_path
    )
    assert model_hit_rate >= 1.3 * baseline_hit_rate


@pytest.mark.parametrize(
    "skills",
    [{}, {"a": ["X"], "b": ["X", "Y", "Z"], "c": ["W ", "W", ""], "gone": ["V"]}],
)
def test_suggestions_with_fewer_than_five_skills(spark, tables, tmp_path, skills):
    suggestion_hit_rates(
        spark, tables(raw_jobs=map(stored, "abc"), job_skills=pairs(**skills)), tmp_path
    )


def forecast_errors(spark, data_dir):
    """Validate the actual and baseline counts and return the total absolute errors of the forecast and baseline."""
    weekly_counts = defaultdict(Counter)
    for job in (
        job for job in read_staged_jobs(data_dir).values() if job["posted_date"]
    ):
        for skill in job["skills"]:
            weekly_counts[skill][(job["posted_date"] - MAY).days // 7] += 1
    rows = collect_tuples(predictions.skill_demand_forecast(spark, data_dir))
    assert [row[:4] for row in rows] == sorted(
        (
            skill,
            MAY + timedelta(weeks=horizon),
            counts[horizon],
            sum(counts[week] for week in range(-40, 0)) / 40,
        )
        for skill, counts in weekly_counts.items()
        for horizon in range(4)
        if min(counts) < 0
    )
    assert all(0 <= row[4] < math.inf for row in rows)
    return sum(abs(row[4] - row[2]) for row in rows), sum(
        abs(row[3] - row[2]) for row in rows
    )


def test_forecast_beats_historical_mean_baseline(spark, large_sample_dir):
    forecast_error, baseline_error = forecast_errors(spark, large_sample_dir)
    assert forecast_error <= 0.85 * baseline_error


def test_forecast_has_four_rows_per_skill_with_history(spark, any_dir):
    forecast_errors(spark, any_dir)


def test_forecast_extrapolates_linear_trend_without_leaking_actuals(spark, tables):
    posted_dates = [
        MAY + timedelta(weeks=week) for week in range(-40, 0) for _ in range(41 + week)
    ] + [MAY] * 500
    jobs = [stored(f"j{i}", posted_date=str(day)) for i, day in enumerate(posted_dates)]
    data_dir = tables(
        raw_jobs=jobs, job_skills=pairs(**{job["job_id"]: ["SQL"] for job in jobs})
    )
    forecasts = [
        row[-1]
        for row in collect_tuples(predictions.skill_demand_forecast(spark, data_dir))
    ]
    assert forecasts == pytest.approx([41, 42, 43, 44])
