"""DuckDB reference queries for the skill extraction jobs."""

from jobmart.plans.common_sql import default_skills

_WORD = r"[\p{L}\p{N}_]"

PENDING_DESCRIPTIONS = """
SELECT job_id, coalesce(job_description, '') AS job_description FROM raw_jobs WHERE NOT is_parsed
"""

ENRICHED_PAIRS = f"""
WITH pending AS (SELECT * FROM raw_jobs WHERE NOT is_parsed),
found AS ({default_skills("pending", "job_id")}),
pairs AS (
    SELECT DISTINCT job_id, skill_name, false AS is_new FROM job_skills
    UNION ALL SELECT job_id, skill_name, true FROM found ANTI JOIN job_skills USING (job_id, skill_name))
SELECT pairs.*, CASE WHEN is_parsed IS NOT NULL THEN true END AS is_parsed FROM pairs LEFT JOIN raw_jobs USING (job_id)
"""

DEFAULT_SKILL_MATCHES = default_skills("posting_feed", "row_id, job_id")


def _mark_word_boundaries(text: str) -> str:
    """Return SQL that lowercases the text and wraps each word in control characters."""
    return (
        rf"regexp_replace(lower({text}), '({_WORD}+)', chr(2) || '\1' || chr(3), 'g')"
    )


def _tokens(text: str) -> str:
    """Return SQL that splits the text into a list of lowercase tokens."""
    return rf"regexp_extract_all(lower({text}), '{_WORD}+(?:\.{_WORD}+)*[+#]*')"


# Use each term's first word as the join key, since any matching description must contain it.
# Terms with no word characters are checked against every description.
ALIAS_MATCHES = f"""
WITH terms AS (
    SELECT DISTINCT {_mark_word_boundaries("trim(term, ' ')")} AS marked_term, skill_name,
        regexp_extract(lower(term), '{_WORD}+') AS word
    FROM skill_terms WHERE trim(term, ' ') <> '' AND skill_name IS NOT NULL),
descriptions AS MATERIALIZED (
    SELECT job_id, {_mark_word_boundaries("job_description")} AS marked_text,
        list_distinct(regexp_extract_all(lower(job_description), '{_WORD}+') || ['']) AS words
    FROM raw_jobs)
SELECT job_id, skill_name, count(*) AS matched_terms
FROM (SELECT job_id, marked_text, unnest(words) AS word FROM descriptions) JOIN terms USING (word)
WHERE contains(marked_text, marked_term) GROUP BY ALL
"""

PHRASE_MATCHES = f"""
WITH term_tokens AS (
    SELECT phrase, skill_name, unnest(phrase) AS token, generate_subscripts(phrase, 1) AS place
    FROM (SELECT DISTINCT {_tokens("term")} AS phrase, skill_name FROM skill_terms WHERE skill_name IS NOT NULL)),
text_tokens AS (
    SELECT row_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT row_id, {_tokens("job_description")} AS tokens FROM posting_feed)),
starts AS (
    SELECT row_id, skill_name, phrase, text_tokens.place - term_tokens.place AS start
    FROM text_tokens JOIN term_tokens USING (token)
    GROUP BY row_id, skill_name, phrase, start HAVING count(*) = len(phrase))
SELECT row_id, skill_name, count(DISTINCT start) AS mentions FROM starts GROUP BY ALL
"""

REPARSED_PAIRS = f"""
SELECT job_id, skill_name,
    CASE WHEN old.job_id IS NULL THEN 'added' WHEN new.job_id IS NULL THEN 'removed' ELSE 'kept' END AS outcome
FROM (SELECT DISTINCT * FROM job_skills) old FULL JOIN ({ALIAS_MATCHES}) new USING (job_id, skill_name)
"""

REFRESHED_PAIRS = f"""
SELECT * FROM ({REPARSED_PAIRS}) WHERE outcome <> 'kept' AND job_id IN (SELECT job_id FROM raw_jobs WHERE NOT is_parsed)
"""
