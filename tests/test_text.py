"""Tests for skill matching, title standardization and skill discovery on manually verifiable text."""

import random
import re

import pytest
from pyspark.sql.functions import array_join, col, lit

from jobmart.functions.text import english_tokens, find_keywords, technical_tokens
from jobmart.plans import extraction, modelling
from jobmart.rules import DEFAULT_SKILLS
from tests.support import (
    collect_dicts,
    feed,
    make_df,
    pairs,
    make_posting,
    read_rows,
    stored,
    collect_tuples,
)


def apply_to_texts(spark, column_fn, texts):
    """Apply a column function to each text and return a dict of results keyed by text."""
    df = make_df(spark, "skill_terms", [{"term": text} for text in texts])
    return {
        row["term"]: row["result"]
        for row in collect_dicts(df.withColumn("result", column_fn(col("term"))))
    }


def make_term_rows(*entries):
    return [{"term": term, "skill_name": skill} for term, skill in entries]


def test_find_keywords_matches_whole_words_case_insensitively(spark):
    cases = {
        "SQL/Python sql": ["SQL", "Python"],
        "spark-based": ["Spark"],
        "PySpark on PostgreSQL": ["PySpark", "PostgreSQL"],
        "We excel and react fast": ["Excel", "React"],
        "React.js": ["React"],
        "😀git\naws": ["Git", "AWS"],
        "python3 my_sql ésql 𝒜sql sql𝒜 毎日SQLを ReactJS GitHub": [],
        "": [],
        None: [],
    }
    assert (
        apply_to_texts(spark, lambda text: find_keywords(text, DEFAULT_SKILLS), cases)
        == cases
    )


def test_find_keywords_accepts_custom_single_word_keywords(spark):
    assert apply_to_texts(
        spark, lambda text: find_keywords(text, ["R", "Élan"]), ["ÉLAN or r"]
    ) == {"ÉLAN or r": ["Élan", "R"]}
    with pytest.raises(ValueError, match="single words"):
        find_keywords(lit(""), ["c++"])


def test_technical_tokens_keep_dots_and_trailing_symbols(spark):
    cases = {
        "React.js, C++17 a..b c#. x-y": [
            "react.js",
            "c++",
            "17",
            "a",
            "b",
            "c#",
            "x",
            "y",
        ],
        "+ #": [],
    }
    assert apply_to_texts(spark, technical_tokens, cases) == cases


def test_english_tokens(spark):
    cases = {
        "Don't skip Python's docs, we’re strict.": "do n't skip python 's docs , we ’re strict .",
        "Tools (e.g. SQL, etc.) in the U.S.": "tools ( e.g. sql , etc. ) in the u.s.",
        "Spark-based CI/CD": "spark - based ci / cd",
        "See https://example.com/python?x=1, or example.org/sql.": (
            "see https://example.com/python?x=1 , or example.org/sql ."
        ),
        "Mail python.jobs@example.com!": "mail python.jobs@example.com !",
        "R&D uses R, C++, C#, .NET and Node.js.": "r&d uses r , c++ , c# , .net and node.js .",
        "We use Scala.Then Python+Excel": "we use scala . then python + excel",
    }
    assert (
        apply_to_texts(spark, lambda text: array_join(english_tokens(text), " "), cases)
        == cases
    )


def test_dictionary_matchers_differ_only_in_punctuation_handling(spark, tables):
    text = "React.js, c++17 and machine-learning. A machine. Learning is at https://example.com/sql"
    data_dir = tables(
        raw_jobs=[stored("a", job_description=text)],
        posting_feed=feed([make_posting("a", job_description=text)]),
        skill_terms=make_term_rows(
            ("react", "React"),
            (" C++ ", "C++"),
            ("Machine Learning", "ML"),
            ("sql", "SQL"),
        ),
    )
    literal_matches = collect_tuples(extraction.match_skill_aliases(spark, data_dir))
    assert literal_matches == [("a", "C++", 1), ("a", "React", 1), ("a", "SQL", 1)]
    assert collect_tuples(extraction.match_skill_phrases(spark, data_dir)) == [
        (1, "C++", 1),
        (1, "ML", 2),
        (1, "SQL", 1),
    ]
    assert collect_tuples(
        extraction.match_skills_by_language_rules(spark, data_dir)
    ) == [("a", "C++", 1)]


def test_alias_matcher_agrees_with_regex_search_on_random_text(spark, tables):
    rng = random.Random(5)

    def make_random_text(max_length):
        return "".join(rng.choices("aabB  é𝒜1_+.\n", k=rng.randint(1, max_length)))

    def find_term(term, text):
        boundary = r"(?:(?<!\w)|(?!\w))"
        return re.search(
            f"{boundary}{re.escape(term.strip(' ').lower())}{boundary}", text.lower()
        )

    terms = {
        term for term in (make_random_text(5) for _ in range(300)) if term.strip(" ")
    }
    texts = {f"j{i}": make_random_text(40) for i in range(500)}
    data_dir = tables(
        raw_jobs=[
            stored(job_id, job_description=text) for job_id, text in texts.items()
        ],
        skill_terms=make_term_rows(*zip(terms, terms)),
    )
    expected = sorted(
        (job_id, term, 1)
        for term in terms
        for job_id, text in texts.items()
        if find_term(term, text)
    )
    assert len(expected) > 1000
    assert collect_tuples(extraction.match_skill_aliases(spark, data_dir)) == expected


def test_matchers_do_not_truncate_long_texts(spark, tables):
    text = "x" * 100_000 + " " + "a.b-c " * 30_000 + "Machine Learning in SQL"
    data_dir = tables(
        raw_jobs=[stored("a", job_description=text)],
        posting_feed=feed([make_posting("a", job_description=text)]),
        skill_terms=make_term_rows(("machine learning", "ML")),
    )
    matchers = (
        extraction.match_skill_aliases,
        extraction.match_skill_phrases,
        extraction.match_skills_by_language_rules,
    )
    for matcher in matchers:
        assert collect_tuples(matcher(spark, data_dir), "skill_name") == [("ML",)]
    assert collect_tuples(
        extraction.match_default_skills(spark, data_dir), "skill_name"
    ) == [("SQL",)]


def test_language_rule_matcher_agrees_with_brute_force_token_scan(spark, awkward_dir):
    jobs = read_rows(awkward_dir, "raw_jobs")
    term_rows = read_rows(awkward_dir, "skill_terms")
    tokens_by_text = apply_to_texts(
        spark,
        english_tokens,
        {job["job_description"] for job in jobs} | {row["term"] for row in term_rows},
    )
    match_positions = {}
    for job in jobs:
        tokens = tokens_by_text[job["job_description"]] or []
        for phrase, skill in (
            (tokens_by_text[row["term"]], row["skill_name"]) for row in term_rows
        ):
            for start in range(len(tokens) if phrase and skill is not None else 0):
                if tokens[start : start + len(phrase)] == phrase:
                    match_positions.setdefault((job["job_id"], skill), set()).add(start)
    expected = sorted(
        (*pair, len(positions)) for pair, positions in match_positions.items()
    )
    assert (
        collect_tuples(extraction.match_skills_by_language_rules(spark, awkward_dir))
        == expected
    )


def test_titles_map_to_standard_roles(spark, tables):
    cases = {
        "Data Engineer": ("Data Engineer", "Mid", "title"),
        "Senior Data Engineer, Billing (Req 12)": ("Data Engineer", "Senior", "title"),
        "SR. DATA ENG\t": ("Data Engineer", "Senior", "title"),
        "Data Engineer II - apply today": ("Data Engineer", "Mid", "title"),
        "(Junior) Data Engineer": ("Data Engineer", "Junior", "title"),
        "Lead Data Engineer wanted now": ("Data Engineer", "Lead", "phrase"),
        "Leadership Coach": ("Leadership Coach", "Mid", "none"),
        "Trainee": ("Data Engineer", "Trainee", "skills"),
        "": (None, "Mid", "none"),
    }
    data_dir = tables(
        raw_jobs=[stored(f"j{i}", title=title) for i, title in enumerate(cases)],
        job_skills=pairs(j0=["Spark"], j6=["Talking"], j7=["Spark ", "Talking"]),
    )
    rows = collect_tuples(extraction.standardize_titles(spark, data_dir))
    assert {row[1]: row[2:] for row in rows} == cases


def test_title_standardization_handles_boilerplate_word_order_and_seniority(
    spark, tables
):
    cases = {
        "Remote - Data Engineer": ("Data Engineer", "Mid"),
        "Urgent: Data Engineer": ("Data Engineer", "Mid"),
        "New York | Data Engineer in Training Town *new*": ("Data Engineer", "Mid"),
        "Data Engineer I": ("Data Engineer", "Junior"),
        "Data Engineer IV": ("Data Engineer", "Lead"),
        "Staff Data Engineer": ("Data Engineer", "Staff"),
        "🚀 Sr. Engineer, Data, full time": ("Data Engineer", "Senior"),
        "Data Engineer, Principal": ("Data Engineer", "Principal"),
        "Data Engineer": ("Data Engineer", "Mid"),
        "Data Eng. (Lead)": ("Data Engineer", "Lead"),
        "Data Enginner": ("Data Engineer", "Mid"),
        "Manager, Payroll": ("Payroll Manager", "Mid"),
        "Manager, Data Engineering": ("Data Engineering Manager", "Mid"),
        "Tech Lead": ("Tech Lead", "Mid"),
        "School Principal": ("School Principal", "Mid"),
        "Lead Principal, School": ("School Principal", "Lead"),
        "Jr. Staff Nurse": ("Staff Nurse", "Junior"),
        "---": (None, "Mid"),
        None: (None, "Mid"),
    }
    adverts = [
        {"advert_id": i, "job_id": "a", "title": title}
        for i, title in enumerate([*cases] * 3)
    ]
    rows = collect_dicts(
        extraction.standardize_advert_titles(spark, tables(job_adverts=adverts))
    )
    assert len(rows) == len(adverts)
    assert {
        row["title"]: (row["standard_role"], row["seniority"]) for row in rows
    } == cases


def test_standard_roles_have_low_cardinality_and_high_coverage(spark, sample_dir):
    rows = collect_dicts(extraction.standardize_titles(spark, sample_dir))
    assert sorted(row["job_id"] for row in rows) == sorted(
        job["job_id"] for job in read_rows(sample_dir, "raw_jobs")
    )
    assert len({row["standard_role"] for row in rows}) * 10 < len(
        {row["job_title"] for row in rows}
    )
    assert sum(row["matched_by"] == "none" for row in rows) < len(rows) / 100


def test_imputes_salaries_for_rare_titles_by_standard_role(spark, tables):
    missing_salary = {"salary_min": None, "salary_max": "n/a"}
    data_dir = tables(
        raw_jobs=[
            stored("a", title="Senior Analyst", salary_min="300", salary_max="500"),
            stored("b", title="Analyst"),
            stored("c", title="Sr. Analyst (Req 1)", **missing_salary),
            stored("d", title="Junior Analyst", **missing_salary),
            stored("e", title="Cook", **missing_salary),
            stored("f", title="Analyst", currency=None, **missing_salary),
        ]
    )
    assert collect_tuples(
        modelling.impute_standard_role(spark, data_dir),
        "job_id",
        "salary_midpoint",
        "min_source",
    ) == [
        ("a", 400, "own"),
        ("b", 150, "own"),
        ("c", 400, "role_seniority"),
        ("d", 275, "role"),
        ("e", 275, "currency"),
        ("f", None, None),
    ]


def test_discovery_requires_multiple_employers_and_cooccurrence_with_known_skills(
    spark, tables
):
    text = "Work in sunny Lisbon. We use SQL, Zorblat Studio, CI/CD and vex.js daily."
    rows = [
        make_posting(f"j{n}", company_name=f"Firm {n}", job_description=text)
        for n in range(3)
    ]
    rows += [
        make_posting(f"k{n}", job_description="We use SQL and AcmeTool.")
        for n in range(5)
    ]
    rows += [make_posting(None, company_name=None, job_description=None)]
    data_dir = tables(
        posting_feed=feed(rows, rows),
        skill_terms=make_term_rows(("sql", "SQL"), ("CI/CD", "CI/CD"), (None, "X")),
    )
    proposals_df = extraction.discover_new_skills(spark, data_dir)
    expected = [("Zorblat Studio", 3, 3), ("vex.js", 3, 3)]
    assert (
        collect_tuples(proposals_df, "proposed_name", "posting_count", "company_count")
        == expected
    )


def test_discovery_ignores_plus_separators_and_partial_names(spark, tables):
    texts = ["We use SQL+Zorblat Cloud Studio and Quux++ daily."] * 15 + [
        "We use SQL and Zorblat Cloud\nStudio."
    ] * 3
    rows = [
        make_posting(f"j{n}", company_name=f"Firm {n}", job_description=text)
        for n, text in enumerate(texts)
    ]
    data_dir = tables(
        posting_feed=feed(rows), skill_terms=make_term_rows(("sql", "SQL"))
    )
    proposals_df = extraction.discover_new_skills(spark, data_dir)
    assert collect_tuples(proposals_df, "proposed_name") == [
        ("Quux++",),
        ("Zorblat Cloud Studio",),
    ]


def test_discovery_recovers_held_out_skills(spark, tables, sample_dir):
    feed_rows = read_rows(sample_dir, "posting_feed")
    term_rows = read_rows(sample_dir, "skill_terms")
    corpus = " ".join(
        {
            row["job_description"] or ""
            for row in feed_rows
            if len(row["job_description"] or "") < 1000
        }
    )
    skill_names = sorted(
        {
            row["skill_name"]
            for row in term_rows
            if re.fullmatch(r"[A-Z][\w .+]+", row["skill_name"] or "")
        }
    )
    held_out = [name for name in skill_names if corpus.count(f" {name}") >= 10][::4]
    data_dir = tables(
        posting_feed=feed_rows,
        skill_terms=[row for row in term_rows if row["skill_name"] not in held_out],
    )
    proposed_terms = {
        row["term"]
        for row in collect_dicts(extraction.discover_new_skills(spark, data_dir))
    }
    assert len(held_out) >= 10
    assert sum(name.lower() in proposed_terms for name in held_out) >= 0.9 * len(
        held_out
    )
    assert len(proposed_terms) <= 3 * len(held_out)


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "job", [extraction.standardize_titles, modelling.impute_standard_role]
)
def test_role_jobs_return_one_row_per_job_id(spark, awkward_dir, empty_dir, job):
    for data_dir in (awkward_dir, empty_dir):
        job_ids = sorted((row["job_id"],) for row in read_rows(data_dir, "raw_jobs"))
        assert collect_tuples(job(spark, data_dir), "job_id") == job_ids
