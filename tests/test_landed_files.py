"""Tests for the landing file jobs against a reference that parses character by character and loads files sequentially."""

import json
import os
import random
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from types import SimpleNamespace

import pytest

from jobmart.plans import csv_paths, landing, loading, quality, streams
from jobmart.rules import DEFAULT_RULES, DEFAULT_SKILLS, FIELD_LIMITS, NULL_PLACEHOLDERS
from jobmart.schemas import POSTING_FIELDS
from jobmart.sources.csv_files import records_by_position, parse_csv_files
from jobmart.sources.inputs import read_landed_files
from jobmart.sources.store import open_store
from tests.support import (
    assert_same_rows,
    make_csv_text,
    collect_dicts,
    make_landing_files,
    make_posting,
    read_rows,
    stored,
    collect_tuples,
    write_tables,
)

RULES = DEFAULT_RULES


def split_records(text):
    """Parse CSV text up to the first quoting error and return (records, has_quoting_error)."""
    text, pos = text.removeprefix("\ufeff"), 0
    records = []

    def peek_line_ending():
        return next(
            (ending for ending in ("\n", "\r\n") if text.startswith(ending, pos)), ""
        )

    def at_field_end():
        return pos == len(text) or text[pos] == "," or peek_line_ending()

    while pos < len(text):
        if peek_line_ending():
            pos += len(peek_line_ending())
            continue
        fields = []
        while True:
            value = ""
            if text.startswith('"', pos):
                pos += 1
                while text.startswith('""', pos) or not text.startswith('"', pos):
                    if pos == len(text):
                        return records, True
                    value += text[pos]
                    pos += 2 if text[pos] == '"' else 1
                pos += 1
            else:
                while not at_field_end() and text[pos] != '"':
                    value, pos = value + text[pos], pos + 1
                value = value or None
            if not at_field_end():
                return records, True
            fields.append(value)
            if not text.startswith(",", pos):
                break
            pos += 1
        records.append(fields)
    return records, False


class CsvFile:
    """A landed CSV file parsed by position (`postings`) and by name (`columns`). Each is None if that parse fails."""

    def __init__(self, row):
        self.id = row["file_id"]
        self.landed_at = row["landed_at"]
        lines, has_quoting_error = split_records(row["file_text"])
        self.header = [name or "" for name in lines[0]] if lines else []
        records = lines[1:]
        self.postings = self.columns = None
        if not has_quoting_error and all(len(record) == 12 for record in records):
            self.postings = [dict(zip(POSTING_FIELDS, record)) for record in records]
        if (
            lines
            and not has_quoting_error
            and all(len(record) <= len(self.header) for record in records)
        ):
            padded = [record + [None] * len(self.header) for record in records]
            self.columns = [
                [
                    None if record[index] in ("", *NULL_PLACEHOLDERS) else record[index]
                    for record in padded
                ]
                for index in range(len(self.header))
            ]
        self.size = len(records)

    def column(self, name):
        return self.columns[self.header.index(name)] if name in self.header else []

    def absent(self, names):
        return ", ".join(name for name in names if name not in self.header)

    def unaccepted(self, name):
        return [
            value
            for value in self.column(name)
            if value not in (None, *RULES.accepted_values[name])
        ]

    def failures(self):
        job_ids = self.column("job_id")
        checks = [
            ("missing required columns: {}", self.absent(RULES.required_columns)),
            ("'job_id' contains null values", None in job_ids),
            ("'title' contains null values", None in self.column("title")),
            ("job_id contains {} duplicate value(s)", len(job_ids) - len(set(job_ids))),
            (
                "work_type has invalid value(s): {}",
                ", ".join(sorted(set(self.unaccepted("work_type")))),
            ),
        ]
        return "; ".join(
            message.format(violation) for message, violation in checks if violation
        )

    def warnings(self):
        posted_dates = [parse_iso_date(text) for text in self.column("posted_date")]
        null_rates = [
            round(Fraction(values.count(None), self.size or 1), 4)
            for values in self.columns
        ]
        checks = [
            *(
                (f"'{name}' is {round(rate * 100)}% null", rate >= 0.25)
                for name, rate in zip(self.header, null_rates)
            ),
            (
                "currency has non-standard value(s): {}",
                ", ".join(sorted(set(self.unaccepted("currency")))),
            ),
            ("posted_date has {} invalid value(s)", posted_dates.count(None)),
            (
                "posted_date has {} future-dated record(s)",
                sum(day > date(2026, 7, 1) for day in posted_dates if day),
            ),
            (
                "posted_date has {} record(s) older than 120 days",
                sum(day < date(2026, 3, 3) for day in posted_dates if day),
            ),
        ]
        return "; ".join(
            message.format(violation) for message, violation in checks if violation
        )

    def passes(self):
        return self.columns is not None and not self.failures()

    def loads(self):
        return self.postings is not None and meets_constraints(self.postings)


def meets_constraints(postings):
    return (
        len({row["job_id"] for row in postings} - {None}) == len(postings)
        and all(row["title"] is not None for row in postings)
        and all(
            len(row[name] or "") <= limit
            for row in postings
            for name, limit in FIELD_LIMITS.items()
        )
    )


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def read_csv_files(data_dir):
    files = [
        CsvFile(row)
        for row in read_rows(data_dir, "landing_files")
        if row["file_name"].endswith(".csv")
    ]
    return sorted(files, key=lambda file: (file.landed_at, file.id))


def load_sequentially(data_dir, files):
    jobs_by_id = {
        row["job_id"]: {**row, "file_id": None}
        for row in read_rows(data_dir, "raw_jobs")
    }
    for file in files:
        for row in file.postings:
            jobs_by_id[row["job_id"]] = {
                **row,
                "is_parsed": False,
                "ingested_at": file.landed_at,
                "file_id": file.id,
            }
    return list(jobs_by_id.values())


def test_reading_by_position(spark, any_dir):
    expected = [
        {"file_id": file.id, "record_no": record_no, **row}
        for file in read_csv_files(any_dir)
        for record_no, row in enumerate(file.postings or [], start=1)
    ]
    assert_same_rows(collect_dicts(landing.read_landing_csv(spark, any_dir)), expected)


def test_reading_by_name(spark, any_dir):
    expected = [
        {"file_id": file.id, "record_no": index + 1}
        | {
            name: file.column(name)[index] if name in file.header else None
            for name in POSTING_FIELDS
        }
        for file in read_csv_files(any_dir)
        if file.columns
        for index in range(file.size)
    ]
    assert_same_rows(
        collect_dicts(landing.read_landing_csv_by_name(spark, any_dir)), expected
    )


def test_validation(spark, any_dir):
    expected = [
        {
            "file_id": file.id,
            "readable": file.columns is not None,
            "passed": file.passes(),
            "row_count": file.columns and file.size,
            "column_count": file.columns and len(file.header),
            "failures": file.columns and file.failures(),
            "warnings": file.columns and file.warnings(),
        }
        for file in read_csv_files(any_dir)
    ]
    assert_same_rows(
        collect_dicts(quality.validate_landing_files(spark, any_dir)), expected
    )


def test_expectations(spark, any_dir):
    expected = []
    for file in (file for file in read_csv_files(any_dir) if file.columns):
        counts = {
            ("not_null", name): file.column(name).count(None)
            for name in ("job_id", "title")
        }
        counts |= {
            ("in_set", name): len(file.unaccepted(name))
            for name in ("work_type", "currency")
        }
        expected += [
            (file.id, "column_exists", name, None, name in file.header)
            for name in RULES.required_columns
        ]
        expected += [
            (file.id, kind, name, n, n == 0)
            for (kind, name), n in counts.items()
            if name in file.header
        ]
    columns = ("file_id", "expectation", "column_name", "unexpected_count", "success")
    assert_same_rows(
        collect_dicts(quality.expectation_suite(spark, any_dir)),
        [dict(zip(columns, row)) for row in expected],
    )


def test_header_drift(spark, any_dir):
    def classify_layout(header):
        if sorted(header) != sorted(POSTING_FIELDS):
            return "different"
        return "expected" if tuple(header) == POSTING_FIELDS else "reordered"

    expected = [
        {
            "file_id": file.id,
            "column_count": len(file.header),
            "missing_required": file.absent(RULES.required_columns),
            "missing_optional": file.absent(
                ["state", "posted_date", "salary_min", "salary_max", "currency"]
            ),
            "extra_columns": ", ".join(
                name for name in file.header if name not in POSTING_FIELDS
            ),
            "layout": classify_layout(file.header),
        }
        for file in read_csv_files(any_dir)
    ]
    assert_same_rows(
        collect_dicts(landing.landing_header_drift(spark, any_dir)), expected
    )


def test_loading(spark, any_dir):
    expected = load_sequentially(
        any_dir, [file for file in read_csv_files(any_dir) if file.loads()]
    )
    assert_same_rows(
        collect_dicts(loading.load_landing_files(spark, any_dir)), expected
    )


def test_dry_run_verdicts(spark, any_dir):
    verdicts = collect_tuples(
        loading.landing_file_verdicts(spark, any_dir), "file_id", "accepted", "reasons"
    )
    expected = sorted(
        (file.id, file.passes() and file.loads()) for file in read_csv_files(any_dir)
    )
    assert [verdict[:2] for verdict in verdicts] == expected
    assert all(accepted == (reasons == "") for _, accepted, reasons in verdicts)


def test_stream_ingests_only_valid_files(spark, any_dir, tmp_path):
    files = read_csv_files(any_dir)
    accepted = [file for file in files if file.passes() and file.loads()]
    skills_by_job = defaultdict(set)
    for job_skill in read_rows(any_dir, "job_skills"):
        skills_by_job[job_skill["job_id"]].add(job_skill["skill_name"])
    for row in (row for file in accepted for row in file.postings):
        words = re.findall(r"\w+", (row["job_description"] or "").lower())
        skills_by_job[row["job_id"]] |= {
            skill for skill in DEFAULT_SKILLS if skill.lower() in words
        }
    expected = [
        {name: value for name, value in row.items() if name != "is_parsed"}
        | {"skill_pairs": len(skills_by_job[row["job_id"]])}
        for row in load_sequentially(any_dir, accepted)
    ]
    assert_same_rows(
        collect_dicts(streams.stream_validated_ingest(spark, any_dir, str(tmp_path))),
        expected,
    )

    store = open_store(spark, str(tmp_path))
    assert collect_tuples(store["file_log"], "file_id", "accepted") == sorted(
        (file.id, file in accepted) for file in files
    )
    rejected = collect_dicts(store["rejected_files"])
    assert sorted(row["file_id"] for row in rejected) == sorted(
        file.id for file in files if file not in accepted
    )
    assert all(row["reasons"] and row["file_text"] is not None for row in rejected)


def expected_json_rows(data_dir):
    def reject_constant(constant):
        raise ValueError(constant)

    def as_text(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    expected = []
    for file in (
        row
        for row in read_rows(data_dir, "landing_files")
        if row["file_name"].endswith(".jsonl")
    ):
        for line_no, line in enumerate(file["file_text"].split("\n"), start=1):
            if not line.strip(" \t\r\f\v"):
                continue
            try:
                parsed = json.loads(line, parse_constant=reject_constant)
            except ValueError:
                parsed = None
            is_corrupt = not isinstance(parsed, dict)
            fields = {
                name: None if is_corrupt else as_text(parsed.get(name))
                for name in POSTING_FIELDS
            }
            expected.append(
                {
                    "file_id": file["file_id"],
                    "line_no": line_no,
                    "is_corrupt": is_corrupt,
                    **fields,
                }
            )
    return expected


def test_json_lines(spark, any_dir):
    assert_same_rows(
        collect_dicts(landing.read_landing_json(spark, any_dir)),
        expected_json_rows(any_dir),
    )


@pytest.mark.parametrize("job", [landing.read_landing_json, loading.load_landing_json])
def test_json_numbers_preserve_original_text(spark, tables, job):
    numbers = [
        "72500.50",
        "12345678.5",
        "1e3",
        "0.1234567890123456789",
        "1e999",
        "-0",
        '[1.50,{"1":2E+1},"3.0"]',
    ]
    lines = (
        f'{{"job_id": {n}, "title": "\\" 1.0: \\\\", "salary_min" :{text} }}'
        for n, text in enumerate(numbers)
    )
    result_df = job(
        spark,
        tables(landing_files=make_landing_files("\n".join(lines), suffix=".jsonl")),
    )
    expected = [(str(n), '" 1.0: \\', text) for n, text in enumerate(numbers)]
    assert collect_tuples(result_df, "job_id", "title", "salary_min") == expected


def test_loading_json_lines(spark, any_dir):
    postings_by_file = defaultdict(list)
    for row in (row for row in expected_json_rows(any_dir) if not row["is_corrupt"]):
        postings_by_file[row["file_id"]].append(
            {name: row[name] for name in POSTING_FIELDS}
        )
    load_order = sorted(
        (row["landed_at"], row["file_id"])
        for row in read_rows(any_dir, "landing_files")
    )
    files = [
        SimpleNamespace(
            id=file_id, landed_at=landed_at, postings=postings_by_file[file_id]
        )
        for landed_at, file_id in load_order
    ]
    expected = load_sequentially(
        any_dir, [file for file in files if meets_constraints(file.postings)]
    )
    assert_same_rows(collect_dicts(loading.load_landing_json(spark, any_dir)), expected)


@pytest.fixture(scope="module")
def mangled_dir(tmp_path_factory):
    """Build synthetic fuzz data by randomly inserting or deleting a few characters in valid files."""
    rng = random.Random(3)

    def fuzz_text(text, noise):
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(text), *rng.sample(range(len(text)), 6)])
            text = text[:pos] + rng.choice(noise) + text[pos + rng.randrange(3) :]
        return text

    rows = [
        make_posting("a", city="x,y", state=""),
        make_posting("b", title="NA", job_description='two\r\n"lines"'),
    ]
    unquoted_csv = make_csv_text(
        [make_posting("a"), make_posting("ab", job_description=None)]
    ).replace('"', "")
    csv_noise = ["", ",", '"', '""', "\n", "\r", "\r\n", " ", "\ufeff", "\\", "😀"]
    json_noise = [
        "",
        ",",
        '"',
        "\n",
        "\r",
        " ",
        "\\",
        "{",
        "}",
        "[",
        "]",
        "},{",
        "null",
        "/*",
        "\ufeff",
    ]
    fuzzed_csv = make_landing_files(
        *(
            fuzz_text(rng.choice([unquoted_csv, make_csv_text(rows)]), csv_noise)
            for _ in range(3000)
        )
    )
    fuzzed_json = make_landing_files(
        *(fuzz_text(json.dumps(rng.choice(rows)), json_noise) for _ in range(3000)),
        suffix=".jsonl",
    )
    return write_tables(
        tmp_path_factory.mktemp("mangled"), landing_files=fuzzed_csv + fuzzed_json
    )


@pytest.mark.parametrize(
    "check",
    [
        test_reading_by_position,
        test_validation,
        test_expectations,
        test_header_drift,
        test_loading,
        test_json_lines,
    ],
)
def test_fuzzed_files_match_reference(spark, mangled_dir, check):
    check(spark, mangled_dir)


def test_single_large_file(spark, tables):
    data_dir = tables(
        landing_files=make_landing_files(
            make_csv_text([make_posting(f"j{number}") for number in range(40_000)])
        )
    )
    for check in (test_reading_by_name, test_validation, test_loading):
        check(spark, data_dir)


def test_corrupt_json_lines_preserve_raw_text(spark, tables, tmp_path):
    # The malformed line is synthetic test data.
    data_dir = tables(
        landing_files=make_landing_files(
            '{"job_id": "a"}\n\n{"job_id": \n', suffix=".jsonl"
        )
    )
    landing.read_landing_json(spark, data_dir, str(tmp_path))
    assert collect_tuples(open_store(spark, str(tmp_path))["corrupt_lines"]) == [
        (1, 3, '{"job_id": ')
    ]


@pytest.fixture
def four_files(tables):
    # The malformed files are synthetic test data.
    texts = [
        make_csv_text([make_posting("a", city=None)]),
        'h\n"open',
        "h\n1,2\n",
        make_csv_text([make_posting("b"), make_posting("b")]),
    ]
    return tables(
        landing_files=make_landing_files(*texts), raw_jobs=[stored("a"), stored("z")]
    )


def test_unreadable_files_are_logged_with_reason(spark, four_files, tmp_path):
    landing.read_landing_csv(spark, four_files, str(tmp_path))
    assert collect_tuples(
        open_store(spark, str(tmp_path))["unreadable_files"], "file_id", "reason"
    ) == [
        (2, "broken quoting"),
        (3, "a record does not have 12 fields"),
    ]


def test_loading_is_idempotent(spark, four_files, tmp_path):
    first_run, second_run = (
        collect_tuples(loading.load_landing_files(spark, four_files, str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run
    assert [(row[0], row[3], row[-1]) for row in first_run] == [
        ("a", None, 1),
        ("z", "Austin", None),
    ]
    assert collect_tuples(
        open_store(spark, str(tmp_path))["file_log"],
        "file_id",
        "row_count",
        "accepted",
        "reasons",
    ) == [
        (1, 1, True, ""),
        (2, 1, False, "broken quoting"),
        (3, 1, False, "a record does not have 12 fields"),
        (4, 2, False, "repeated_job_id"),
    ]


def test_reports_preserve_nulls_and_are_overwritten_per_file(
    spark, tables, four_files, tmp_path
):
    def read_reports():
        return {
            path.stem: json.loads(path.read_text()) for path in tmp_path.glob("*.json")
        }

    quality.validate_landing_files(spark, four_files, str(tmp_path))
    assert sorted(read_reports()) == ["jobs_1_quality", "jobs_4_quality"]
    assert read_reports()["jobs_1_quality"]["null_rates"]["city"] == 1.0

    quality.validate_landing_files(
        spark, tables(landing_files=make_landing_files("job_id,title\n")), str(tmp_path)
    )
    report = read_reports()["jobs_1_quality"]
    assert report["missing_columns"] == [
        "company_name",
        "city",
        "country",
        "job_description",
        "work_type",
    ]
    assert report["null_rates"] == {"job_id": None, "title": None}
    assert report["posted_date_quality"]["checked"] is False
    assert report["posted_date_quality"]["oldest_posted_date"] is None
    assert read_reports()["jobs_4_quality"]["failures"] == [
        "job_id contains 1 duplicate value(s)"
    ]


def test_files_on_disk_parse_like_landing_table_rows(spark, tmp_path):
    row = make_posting(
        "é", job_description='two\r\nlines, "quoted"', state="", city=None
    )
    (tmp_path / "jobs.csv").write_bytes(("\ufeff" + make_csv_text([row])).encode())
    records_df = records_by_position(
        parse_csv_files(read_landed_files(spark, str(tmp_path)))
    )
    assert collect_dicts(records_df.select(*POSTING_FIELDS)) == [row]


def test_csv_path_validation_records_provenance_and_load_ignores_stale_updates(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    texts = {
        "old": make_csv_text([make_posting("a"), make_posting("b")]),
        "new": make_csv_text([make_posting("a", work_type="?")]),
        "empty": "",
    }
    for hour, (name, text) in enumerate(texts.items()):
        (input_dir / f"{name}.csv").write_text(text)
        os.utime(input_dir / f"{name}.csv", (3600 * hour,) * 2)

    results = collect_tuples(
        csv_paths.validate_csv_path(spark, str(input_dir), output_dir), "path", "passed"
    )
    assert results == [
        (f"file:{input_dir}/{name}.csv", name == "old") for name in sorted(texts)
    ]
    report = json.loads((tmp_path / "output/quality/old_quality.json").read_text())
    assert report["path"] == f"file:{input_dir}/old.csv"
    assert datetime.now(UTC) - datetime.fromisoformat(
        report["generated_at"]
    ) < timedelta(minutes=10)

    for name in ("new", "old"):
        file_log_df = csv_paths.load_csv_path(
            spark, f"{input_dir}/{name}.csv", output_dir
        )
    assert collect_tuples(file_log_df, "file_name", "accepted") == [
        ("new.csv", True),
        ("old.csv", True),
    ]
    jobs_df = open_store(spark, f"{output_dir}/raw")["raw_jobs"]
    assert collect_tuples(jobs_df, "job_id", "work_type") == [
        ("a", "?"),
        ("b", "Remote"),
    ]
