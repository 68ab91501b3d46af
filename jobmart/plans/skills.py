"""Jobs that report on skill demand."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import associations, similarity, skills
from jobmart.plans.inputs import read_jobs_and_pairs
from jobmart.sources.inputs import read_table


def job_skills_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each posting's skills into a JSON column."""
    return skills.skills_as_json(*read_jobs_and_pairs(spark, data_dir))


def skill_job_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the workbook's presence matrix, with one row per job and one column per default skill."""
    return skills.presence_matrix(*read_jobs_and_pairs(spark, data_dir))


def top_skills_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 10 skills by demand, with their concentration relative to all jobs."""
    return skills.top_skills_by_country(*read_jobs_and_pairs(spark, data_dir))


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly demand, share of postings and month-over-month growth."""
    return skills.monthly_demand(*read_jobs_and_pairs(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's salary premium relative to jobs with the same title, country and currency."""
    return skills.salary_premium(*read_jobs_and_pairs(spark, data_dir))


def skill_taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand through the skill taxonomy, counting each job once per ancestor node."""
    return skills.taxonomy_rollup(
        *read_jobs_and_pairs(spark, data_dir),
        read_table(spark, data_dir, "skill_taxonomy")
    )


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for skill pairs."""
    return associations.compute_cooccurrence(*read_jobs_and_pairs(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of skills across postings, with no upper limit on itemset size."""
    return associations.find_frequent_itemsets(*read_jobs_and_pairs(spark, data_dir))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's centrality in the co-occurrence graph."""
    return associations.compute_centrality(*read_jobs_and_pairs(spark, data_dir))


def similar_titles_by_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each common title, find the five other titles with the most similar skill profiles."""
    return similarity.find_similar_titles(*read_jobs_and_pairs(spark, data_dir))
