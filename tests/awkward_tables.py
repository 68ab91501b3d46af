"""Edge-case input tables, skewed so that a third of the rows share one value of each main key.

All names, text and corrupt files are synthetic test data.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from jobmart.rules import DEFAULT_SKILLS
from jobmart.schemas import POSTING_FIELDS
from tests.support import BASE_TIMESTAMP, make_csv_text, feed

JOB_COUNT = 3600

TITLES = [
    "Analyst",
    " Analyst ",
    "analyst",
    "Analyst\t",
    "",
    " ",
    "All",
    "N/A",
    "Ingénieur",
    "Sr. Analyst (Req 7)",
    *(f"Role {number}" for number in range(40)),
]
COMPANIES = [
    None,
    "",
    "  ",
    "Unknown Company",
    "Ltd",
    "& Co.",
    "---",
    "N/A",
    "Acme",
    "ACME Inc.",
    "Acme Co Ltd",
    "Northwind Traders",
    "Northwind Trader",
    "Northwind Tradres",
    "Nörthwind Traders GmbH",
    "northwind-traders llc",
    "abcdefghi",
    "abcdefghij",
    "abcdefghijk",
    "abcdefghiz",
    "𝒜bcdefghij",
]
INDUSTRIES = [None, "Food", "All"]
LOCATIONS = [
    (None, None, None),
    (" ", "", "Ostland"),
    ("a-b", "c", "Norvessia"),
    ("a", "b-c", "Norvessia"),
    ("x", "y-z", "w"),
    ("x", "y", "z-w"),
    ("Port", "NA", "All"),
    ("Port", "NA", "norvessia"),
    ("😀", "é", "ﬁnland"),
    *((f"Town {number}", None, "Norvessia") for number in range(20)),
]
DATES = [
    None,
    "",
    " 2026-03-04",
    "2026-03-04\n",
    "2026-3-4",
    "2026",
    "2026-02-30",
    "2024-02-29",
    "0000-01-01",
    "1970-01-01",
    "2026-03-02",
    "2026-03-03",
    "٢٠٢٦-03-04",
    "N/A",
]
SALARIES = [
    None,
    None,
    None,
    "",
    " ",
    "N/A",
    "85k",
    "72,500",
    "0",
    "-0",
    "-1",
    "-250.5",
    " 70 ",
    "\t80\n",
    "+5.",
    ".5",
    "1e3",
    "2.5E-1",
    "1.005",
    "-1.005",
    "9999999999.99",
    "9999999999.995",
    "1e11",
    "NaN",
    "Infinity",
    "0x10",
    "1_000",
    "１２",
]
PHRASES = [
    "SQL/Python",
    "spark-based",
    "PySpark",
    "python3",
    "my_sql",
    "ésql",
    "𝒜sql",
    "sql²",
    "React.js",
    "ReactJS",
    "we EXCEL",
    "c++ dev",
    "c++17",
    "abc++",
    "C#,",
    "machine-learning",
    "machine  learning",
    "Machine Learning Ops",
    ".NET",
    "asp.net",
    "a a a",
    'a 27" screen',
    "back\\slash",
    "two\r\nlines",
    "lone\rreturn",
    "git.",
    "Docker😀",
]
TERMS = [
    ("c++", "C++"),
    (" C++ ", "C++"),
    ("c#", "C#"),
    ("react", "React"),
    ("React.js", "React"),
    ("reactjs", "React"),
    ("machine learning", "ML"),
    ("machine-learning", "ML"),
    ("machine learning ops", "MLOps"),
    ("learning", "Study"),
    (".net", ".NET"),
    ("sql", "SQL"),
    ("sql", "SQL"),
    ("SQL", "Databases"),
    ("sql/", "Slash"),
    ("a a", "Echo"),
    ("😀", "Cheer"),
    ("++", "Plus"),
    (None, "Nothing"),
    (" ", "Blank"),
    ("git", None),
    ("excel", ""),
]
SKILLS = [
    *DEFAULT_SKILLS,
    "SQL ",
    " SQL",
    "Sql",
    "",
    " ",
    'Say "hi"\\/',
    "É",
    "😀",
    "ﬁ",
    "A|B",
    "Data",
]
TAXONOMY_EDGES = [
    ("SQL", "Data"),
    ("SQL", "Data"),
    ("SQL", "Languages"),
    ("Python", "Languages"),
    ("Spark", "Data"),
    ("Git", "Git"),
    ("Data", "Level 0"),
    ("Languages", "Level 5"),
    ("Level 20", "Level 17"),
    ("Docker", None),
    ("Unused", "Level 1"),
    *((f"Level {level}", f"Level {level + 1}") for level in range(20)),
]
JSON_LINES = [
    "",
    " \t\r",
    "{}",
    "null",
    "[]",
    "3",
    '"text"',
    '{"job_id": "a"} junk',
    '{"job_id": "a"}, {"job_id": "b"}',
    '{"job_id": "a"}]',
    '{"job_id": "a"',
    "{'job_id': 'a'}",
    '{"job_id": NaN}',
    '{"job_id": "a",}',
    '{"job_id": 01}',
    '{"Job_ID": "a", "more": {"title": "inner"}}',
    ' {"job_id": -7, "title": "", "city": null, "state": true}\r',
    '{"title": "tab\there"}',
    '{"title": "\\u00e9\\n\\ud83d\\ude00", "city": [1,"a"], "salary_min": 10.5}',
    '{"job_id": 123456789012345678901234567890}',
    '[{"job_id": "a"}]',
    "\u00a0",
    '{"city": "x\\q, "title": "a"}',
    '{"city": [1,,], "title": "a"}',
    "{\"city\": ['x']}",
    '{"job_id": "a"},0]',
]


def make_edge_case_tables():
    """Generate deterministic rows for all input tables."""
    rng = random.Random(7)
    raw_jobs = [
        {
            **_make_posting(rng, f"j{number}"),
            "is_parsed": rng.choice([True, True, False, None]),
            "ingested_at": rng.choice(
                [
                    None,
                    BASE_TIMESTAMP - timedelta(hours=rng.randrange(4000)),
                    BASE_TIMESTAMP + timedelta(days=90),
                ]
            ),
        }
        for number in range(JOB_COUNT)
    ]
    rate_dates = [
        date(2025, 9, 1) + timedelta(days=rng.randrange(250)) for _ in range(40)
    ]
    return {
        "raw_jobs": raw_jobs,
        "job_skills": [
            {"job_id": f"j{number}", "skill_name": name}
            for number in range(200, JOB_COUNT + 50)
            for name in [
                _skewed_choice(rng, "SQL", SKILLS, 0.9),
                *rng.sample(SKILLS, rng.choice([0, 1, 2, 5])),
            ]
        ],
        "job_adverts": [
            {"advert_id": number, **job}
            for number, job in enumerate([*raw_jobs, {"job_id": "j0"}])
        ],
        "posting_feed": _make_feed(rng, raw_jobs),
        "landing_files": _make_landing_files(rng),
        "skill_terms": [{"term": term, "skill_name": skill} for term, skill in TERMS],
        "skill_taxonomy": [
            {"node_name": node, "parent_name": parent}
            for node, parent in TAXONOMY_EDGES
        ],
        "company_profiles": [
            {
                "company_name": name,
                "industry": rng.choice(INDUSTRIES),
                "size_range": rng.choice([None, "1-10"]),
            }
            for name in ["Big Agency", "Idle", *COMPANIES[3:14]]
        ],
        "fx_rates": [
            {
                "currency": code,
                "rate_date": rng.choice(rate_dates),
                "usd_rate": rng.choice([None, Decimal(0), rate, rate]),
            }
            for code in ("USD", "EUR", "GBP", "")
            for rate in (
                Decimal(rng.randrange(1, 2 * 10**8)) / 10**8 for _ in range(40)
            )
        ],
        "feed_sources": [
            {"source_name": name, "is_expected": expected}
            for name, expected in (
                ("board", True),
                ("silent", True),
                ("spare", False),
                ("retired", False),
            )
        ],
    }


def _skewed_choice(rng, hot_value, other_values, hot_probability=1 / 3):
    return hot_value if rng.random() < hot_probability else rng.choice(other_values)


def _make_posting(rng, job_id):
    salary_min = rng.randrange(400, 900) * 100
    location = _skewed_choice(rng, ("Capital", "NA", "Norvessia"), LOCATIONS)
    description = " ".join(rng.choices(PHRASES, k=rng.randrange(6)))
    values = (
        job_id,
        _skewed_choice(rng, "Lakehouse Engineer", [*TITLES, f"One-off {job_id}"]),
        _skewed_choice(rng, "Big Agency", COMPANIES),
        *location,
        _skewed_choice(
            rng, str(date(2025, 7, 1) + timedelta(days=rng.randrange(330))), DATES, 0.85
        ),
        _skewed_choice(rng, str(salary_min), SALARIES, 0.7),
        _skewed_choice(rng, f"{salary_min * rng.uniform(1, 1.4):.2f}", SALARIES, 0.7),
        _skewed_choice(
            rng, "USD", ["EUR", "GBP", " EUR", "usd", "AUD", "", None, "NA"]
        ),
        _skewed_choice(
            rng,
            "Remote",
            ["Hybrid", "Onsite", " Remote", "remote", "All", "", None, "n/a"],
        ),
        _skewed_choice(
            rng,
            "One advert for every opening, asking for SQL. " * 3,
            [description, description, description * 9, None],
        ),
    )
    return dict(zip(POSTING_FIELDS, values))


def _make_valid_postings(rng, count):
    """Generate postings that pass the quality gate, many of which update existing jobs."""
    return [
        {
            **_make_posting(rng, f"j{number}"),
            "title": rng.choice(["Analyst", " Role 1", " "]),
            "work_type": rng.choice(["Remote", "Onsite", None, "", "NULL"]),
            "posted_date": rng.choice(
                ["2026-06-15", "2026-07-01", "2026-07-02", *DATES]
            ),
        }
        for number in rng.sample(range(JOB_COUNT - 150, JOB_COUNT + 50), count)
    ]


def _make_feed(rng, raw_jobs):
    hot_key_versions = [_make_posting(rng, "hot") for _ in range(4)]
    resent_postings = [
        {name: row[name] for name in POSTING_FIELDS}
        for row in raw_jobs
        if row["work_type"] == "Onsite"
    ]
    invalid_overrides = [
        {"job_id": None},
        {"job_id": "N/A"},
        {"title": None},
        {"title": ""},
        {"work_type": " "},
        {"city": "é" * 101},
    ]
    rows = feed(
        [
            _make_posting(rng, rng.choice([None, "", "null", "j1", "j1 ", "J1", "j2"]))
            for _ in range(160)
        ],
        *(_make_valid_postings(rng, 120) for _ in range(12)),
        *(
            [
                {**_make_valid_postings(rng, 1)[0], "job_id": "flawed", **override},
                *_make_valid_postings(rng, 31),
            ]
            for override in invalid_overrides
        ),
        [row for row in resent_postings if row["title"].startswith("Role")],
        [{**_make_valid_postings(rng, 1)[0], "city": "😀" * 100}],
        [
            _skewed_choice(rng, hot_key_versions[0], hot_key_versions, 0.8)
            for _ in range(2500)
        ],
    )
    for row in rows:
        week_offset = timedelta(hours=168 * rng.randrange(5))
        row["fetched_at"] = (
            BASE_TIMESTAMP
            + week_offset
            + rng.choice([timedelta(0), timedelta(microseconds=1), timedelta(hours=47)])
        )
        row["source_name"] = rng.choice(["board", "board", "spare", "unlisted"])
    return rows


def _make_landing_files(rng):
    def make_valid_csv(count=4, **options):
        return make_csv_text(_make_valid_postings(rng, count), **options)

    header = ",".join(POSTING_FIELDS)
    base_row = "p1,Analyst,Acme,Port,,Ostland,2026-06-01,1,2,USD,Remote,"
    file_texts = [
        "",
        "\n\r\n",
        "\ufeff",
        header,
        f"\n\n{header}\r\n\r\n",
        '"job_id,title',
        'job"id,title\n1,2',
        'a,,"",a\n1,2,3\n,',
        "\ufeff" + make_valid_csv(),
        make_valid_csv(line_end="\r\n"),
        make_valid_csv(line_end="\n\n"),
        make_valid_csv().rstrip("\n"),
        make_valid_csv(150),
        make_valid_csv(header=POSTING_FIELDS[::-1]),
        make_valid_csv(header=POSTING_FIELDS[1:]),
        make_valid_csv(header=(*POSTING_FIELDS, "zip", "zip")),
        make_valid_csv(
            header=(
                "job_id",
                "title",
                "company_name",
                "country",
                "state",
                "city",
                *POSTING_FIELDS[6:],
            )
        ),
        make_valid_csv(header=(*POSTING_FIELDS[:6], *POSTING_FIELDS[7:])),
        make_valid_csv(header=("title", *POSTING_FIELDS)),
        make_valid_csv() + "short,record\n",
        make_valid_csv() + " \n",
        make_valid_csv() + base_row + "x,y\n",
        make_valid_csv() + base_row + '"open',
        make_valid_csv() + base_row + 'a 27" screen\n',
        make_valid_csv() + base_row + '"closed" late\n',
        make_valid_csv() + base_row + "bare\rreturn\r\n",
        make_valid_csv() + base_row + "ends in a return\r",
        f"{header}\n{base_row}\n{base_row}\n",
        f"only\n{base_row}SQL\n",
        make_csv_text([{**_make_valid_postings(rng, 1)[0], "currency": "X" * 11}]),
        *(
            make_csv_text(
                [
                    _make_posting(rng, rng.choice([None, "", "NA", "j5"]))
                    for _ in range(size)
                ]
            )
            for size in (1, 1, 2, 8)
        ),
        *(make_valid_csv(12) for _ in range(20)),
    ]
    file_names = [f"jobs_{number // 2}.csv" for number in range(len(file_texts))] + [
        "a.jsonl",
        "b.jsonl",
        "c.jsonl",
        "d.CSV",
    ]
    file_texts += [
        "\n".join(JSON_LINES),
        "",
        "".join(json.dumps(row) + "\n" for row in _make_valid_postings(rng, 30)),
        make_valid_csv(),
    ]
    return [
        {
            "file_id": number,
            "file_name": name,
            "landed_at": BASE_TIMESTAMP + timedelta(days=rng.randrange(6)),
            "file_text": text,
        }
        for number, (name, text) in enumerate(zip(file_names, file_texts))
    ]
