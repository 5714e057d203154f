"""Reference SQL (DuckDB dialect) for the timeline and the reports built on it.

Written independently of the Spark plan — a recursive CTE for the hierarchy
and plain per-patient windows — so tests can compare the two.  Tables are read
as views named after the tables (``episode_rows``, ``code_tree``).
"""

from __future__ import annotations

from carepath.operators import codes as C

_WS = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_BANDS = ", ".join(f"'{lo} <= x < {lo + 5}'" for lo in range(0, 95, 5)) + ", '95 <= x <= 100'"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts(x: str) -> str:
    c = f"regexp_replace({_strip(x)}, '[^\\x{{00}}-\\x{{7f}}]', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)")


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: "
            f"CASE WHEN i = 1 OR NOT regexp_full_match(substr({x}, i - 1, 1), '\\p{{L}}') "
            f"THEN upper(substr({x}, i, 1)) ELSE lower(substr({x}, i, 1)) END), '')")


def _age_group(x: str) -> str:
    return f"(coalesce(list_position([{_BANDS}], {x}), 0) - 1)"


# Code dimension: category and subcategory codes with chapter and outermost block.
DIM_CTES = """
paths AS (
    SELECT code AS leaf, code AS anc, kind AS anc_kind, title AS anc_title, parent AS up, 0 AS dist
    FROM code_tree
    UNION ALL
    SELECT p.leaf, t.code, t.kind, t.title, t.parent, p.dist + 1
    FROM paths p JOIN code_tree t ON t.code = p.up
),
flat AS (
    SELECT leaf AS code, max(dist) AS depth,
           arg_max(anc, dist) AS chapter,
           arg_max(anc_title, dist) AS chapter_title,
           arg_max(anc, dist) FILTER (WHERE anc_kind = 'block') AS block,
           arg_max(anc_title, dist) FILTER (WHERE anc_kind = 'block') AS block_title
    FROM paths GROUP BY leaf
),
dim AS (
    SELECT f.code, f.chapter_title, f.block, f.block_title
    FROM flat f JOIN code_tree t ON t.code = f.code
    WHERE t.kind IN ('category', 'subcategory')
)"""


def code_map_cte(name: str, source: str) -> str:
    """CTE ``name`` mapping every distinct ``raw`` of ``source`` to chapter, block,
    block_label, kept_as, missing and known."""
    t = f"upper({_strip('raw')})"
    return f"""
{name}_n AS (
    SELECT raw, {t} AS t,
           ({t} IS NULL OR {t} IN ('', 'NAN', '-')) AS missing,
           substr({t}, 1, 4) AS n
    FROM (SELECT DISTINCT raw FROM {source})
),
{name}_k AS (
    SELECT x.*, coalesce(d4.code, d3.code) IS NOT NULL AS known,
           coalesce(d4.chapter_title, d3.chapter_title) AS k_chapter,
           coalesce(d4.block, d3.block) AS k_block,
           coalesce(d4.block_title, d3.block_title) AS k_block_title
    FROM {name}_n x
    LEFT JOIN dim d4 ON NOT x.missing AND d4.code = substr(x.n, 1, 3) || '.' || substr(x.n, 4, 1)
    LEFT JOIN dim d3 ON NOT x.missing AND d4.code IS NULL AND d3.code = substr(x.n, 1, 3)
),
{name}_c AS (
    SELECT raw, missing, known,
        CASE WHEN missing THEN {_q(C.MISSING_DIAGNOSIS)}
             WHEN known THEN k_chapter
             WHEN n = 'B59' THEN {_q(C.CHAPTER_B59)}
             WHEN length(n) >= 2 AND n LIKE 'U%' THEN {_q(C.CHAPTER_U)}
             WHEN length(n) >= 2 AND n LIKE 'T%' THEN {_q(C.CHAPTER_T)}
             WHEN length(n) >= 2 AND n LIKE 'X%' THEN {_q(C.CHAPTER_X)}
             WHEN regexp_full_match(split_part(n, ',', 1), '{_NUMBER}')
                  OR regexp_full_match(n, '{_NUMBER}') THEN {_q(C.CHAPTER_NUMBER)}
             WHEN length(n) >= 2 AND substr(n, 1, 1) IN ('V', 'W', 'Y') THEN {_q(C.CHAPTER_VWY)}
             ELSE n END AS chapter,
        CASE WHEN missing OR regexp_full_match(t, '[+-]?\\d+') THEN 'Unknown'
             WHEN known THEN k_block
             WHEN n = 'B59' THEN {_q(C.BLOCK_B59)}
             WHEN length(n) >= 2 AND n LIKE 'T%' THEN {_q(C.CHAPTER_T)}
             WHEN length(n) >= 2 AND n LIKE 'X%' THEN {_q(C.CHAPTER_X)}
             WHEN length(n) >= 2 AND n LIKE 'U%' THEN {_q(C.CHAPTER_U)}
             WHEN regexp_full_match(n, '{_NUMBER}') THEN {_q(C.BLOCK_NUMBER)}
             WHEN length(n) >= 2 AND substr(n, 1, 1) IN ('V', 'W', 'Y') THEN {_q(C.CHAPTER_VWY)}
             ELSE n END AS block,
        CASE WHEN missing THEN {_q(C.MISSING_DIAGNOSIS)}
             WHEN known THEN CASE WHEN k_block IS NOT NULL THEN concat_ws(' ', k_block, k_block_title) END
             WHEN n = 'B59' THEN {_q(C.LABEL_B59)}
             WHEN n LIKE 'U%' THEN {_q(C.LABEL_U)}
             WHEN n LIKE 'T%' THEN {_q(C.LABEL_T_PREFIX + C.CHAPTER_T)}
             WHEN n LIKE 'X%' THEN {_q(C.LABEL_X)}
             WHEN regexp_full_match(split_part(n, ',', 1), '{_NUMBER}')
                  OR regexp_full_match(n, '{_NUMBER}') THEN {_q(C.LABEL_NUMBER)}
             WHEN substr(n, 1, 1) IN ('V', 'W', 'Y') THEN {_q(C.LABEL_VWY)}
             ELSE n END AS block_label
    FROM {name}_k
),
{name} AS (
    SELECT *, CASE WHEN length(raw) <= 5 AND length({_title(_strip('chapter'))}) > 5
                   THEN {_title(_strip('chapter'))} END AS kept_as
    FROM {name}_c
)"""


def _timeline_sql(extra: str = "") -> str:
    return f"""
WITH RECURSIVE {DIM_CTES},
prep AS (
    SELECT row_key, person_id, {_ts('start_text')} AS start, {_ts('end_text')} AS "end", care,
           regexp_replace(department, '^å{{1,3}}', '') AS department,
           regexp_replace(location, '^å{{1,3}}', '') AS location,
           urgency, sex, age_band, {_age_group('age_band')} AS age_group, year, patients,
           main_code, secondary_text
    FROM episode_rows WHERE person_id IS NOT NULL
),
ids AS (
    SELECT person_id, dense_rank() OVER (ORDER BY person_id) AS patient_id
    FROM (SELECT DISTINCT person_id FROM episode_rows WHERE person_id IS NOT NULL)
),
merged AS (
    SELECT person_id, start, min(row_key) AS row_key,
        {", ".join(f'arg_min("{c}", row_key) FILTER (WHERE "{c}" IS NOT NULL) AS "{c}"'
                   for c in ["end", "care", "department", "location", "urgency", "sex", "age_band",
                             "age_group", "year", "patients", "main_code", "secondary_text"])}
    FROM prep WHERE start IS NOT NULL GROUP BY person_id, start
),
tok AS (
    SELECT person_id, start, unnest(string_split(secondary_text, ' ')) AS raw
    FROM prep WHERE start IS NOT NULL AND secondary_text IS NOT NULL
),
{code_map_cte('tokmap', 'tok')},
sets AS (
    SELECT tok.person_id, tok.start,
           list(DISTINCT m.kept_as ORDER BY m.kept_as) FILTER (WHERE m.kept_as IS NOT NULL) AS chs
    FROM tok JOIN tokmap m ON m.raw = tok.raw
    GROUP BY tok.person_id, tok.start
),
mains AS (SELECT main_code AS raw FROM merged),
{code_map_cte('mainmap', 'mains')},
ep AS (
    SELECT e.*, m.chapter AS main_chapter, m.block AS main_block, m.block_label AS main_block_label,
           coalesce(s.chs, []::VARCHAR[]) AS secondary_chapters,
           coalesce(epoch_us(e."end") - epoch_us(e.start), 0) AS stay_us
    FROM merged e
    LEFT JOIN mainmap m ON m.raw IS NOT DISTINCT FROM e.main_code
    LEFT JOIN sets s ON s.person_id = e.person_id AND s.start = e.start
),
seq AS (
    SELECT ep.*,
           row_number() OVER w AS visit,
           lag(start) OVER w AS prev_start,
           lag(stay_us) OVER w AS prev_stay_us,
           lag(main_code) OVER w AS prev_main_code
    FROM ep WINDOW w AS (PARTITION BY person_id ORDER BY start)
)
SELECT s.person_id, s.start, i.patient_id, s.row_key, s."end", s.care, s.department, s.location,
       s.urgency, s.sex, s.age_band, s.age_group, s.year, s.patients, s.main_code, s.main_chapter,
       s.main_block, s.secondary_text, s.secondary_chapters, s.stay_us / 3600000000.0 AS stay_hours,
       s.visit,
       CASE WHEN s.prev_start IS NOT NULL AND (
                epoch_us(s.start) - epoch_us(s.prev_start) < 2592000000000
             OR epoch_us(s.start) - epoch_us(s.prev_start) - s.prev_stay_us < 2592000000000)
            THEN 1 ELSE 0 END AS readmission,
       s.prev_start, s.prev_stay_us / 3600000000.0 AS prev_stay_hours, s.prev_main_code{extra}
FROM seq s JOIN ids i ON i.person_id = s.person_id
"""


TIMELINE_SQL = _timeline_sql()


def on_timeline(select: str) -> str:
    """A query over the timeline, as one statement."""
    return f"WITH timeline AS ({TIMELINE_SQL})\n{select}"


BUILD_TIMELINE_SQL = on_timeline("SELECT * FROM timeline")

READMISSION_RATE_BY_URGENCY_SQL = on_timeline("""
SELECT urgency, count(*) AS episodes, sum(readmission) AS readmissions,
       sum(readmission) / count(*) AS rate
FROM timeline GROUP BY urgency""")

COHORT_SUMMARY_SQL = on_timeline("""
SELECT 'all' AS cohort, count(*) AS episodes, sum(readmission) AS readmitted,
       count(*) - sum(readmission) AS not_readmitted, count(DISTINCT patient_id) AS patients
FROM timeline
UNION ALL
SELECT 'no_outpatient', count(*), coalesce(sum(readmission), 0),
       count(*) - coalesce(sum(readmission), 0), count(DISTINCT patient_id)
FROM timeline WHERE care IS DISTINCT FROM 'Poliklinisk omsorg'""")

READMISSION_BY_CHAPTER_YEAR_SQL = on_timeline("""
SELECT main_chapter, year(start) AS start_year, count(*) AS episodes,
       count(DISTINCT patient_id) AS patients, sum(readmission) AS readmissions,
       sum(readmission) / count(*) AS rate
FROM timeline GROUP BY main_chapter, year(start)""")

DEPARTMENT_YEAR_SUMMARY_SQL = on_timeline("""
SELECT department, year(start) AS start_year, count(*) AS episodes,
       count(DISTINCT patient_id) AS patients, sum(readmission) AS readmissions,
       avg(stay_hours) AS mean_stay_hours
FROM timeline GROUP BY department, year(start)""")

_VISITS = "(SELECT patient_id, count(*) AS visits FROM timeline GROUP BY patient_id)"

VISIT_COUNT_SUMMARY_SQL = on_timeline(f"""
SELECT count(*) AS patients, avg(visits) AS mean, stddev_samp(visits) AS std, min(visits) AS min,
       quantile_cont(visits, 0.25) AS p25, quantile_cont(visits, 0.5) AS p50,
       quantile_cont(visits, 0.75) AS p75, quantile_cont(visits, 0.95) AS p95,
       quantile_cont(visits, 0.99) AS p99, max(visits) AS max
FROM {_VISITS}""")

VISIT_MEAN_INTERVAL_SQL = on_timeline(f"""
SELECT count(*) AS n, avg(visits) AS mean, stddev_samp(visits) AS std,
       avg(visits) - 1.96 * stddev_samp(visits) / sqrt(count(*)) AS lower,
       avg(visits) + 1.96 * stddev_samp(visits) / sqrt(count(*)) AS upper
FROM {_VISITS}""")

VISIT_HISTOGRAM_SQL = on_timeline(f"""
SELECT g.visits, coalesce(c.patients, 0) AS patients
FROM (SELECT unnest(range(1, (SELECT max(visits) FROM {_VISITS}) + 1)) AS visits) g
LEFT JOIN (SELECT visits, count(*) AS patients FROM {_VISITS} GROUP BY visits) c ON c.visits = g.visits""")

FLATTEN_HIERARCHY_SQL = f"""
WITH RECURSIVE {DIM_CTES}
SELECT t.code, t.kind, t.title, f.depth, f.chapter, f.chapter_title, f.block, f.block_title
FROM code_tree t JOIN flat f ON f.code = t.code"""

MAIN_CODE_CHAPTERS_SQL = f"""
WITH RECURSIVE {DIM_CTES},
src AS (SELECT main_code AS raw FROM episode_rows),
{code_map_cte('cmap', 'src')}
SELECT e.main_code, count(*) AS rows, any_value(m.chapter) AS chapter
FROM episode_rows e JOIN cmap m ON m.raw IS NOT DISTINCT FROM e.main_code
GROUP BY e.main_code"""

MAIN_CODE_BLOCKS_SQL = f"""
WITH RECURSIVE {DIM_CTES},
src AS (SELECT main_code AS raw FROM episode_rows),
{code_map_cte('cmap', 'src')}
SELECT e.main_code, count(*) AS rows, any_value(m.block) AS block, any_value(m.block_label) AS block_label
FROM episode_rows e JOIN cmap m ON m.raw IS NOT DISTINCT FROM e.main_code
GROUP BY e.main_code"""

SECONDARY_CODE_AUDIT_SQL = f"""
WITH RECURSIVE {DIM_CTES},
src AS (SELECT unnest(string_split(secondary_text, ' ')) AS raw
        FROM episode_rows WHERE secondary_text IS NOT NULL),
{code_map_cte('cmap', 'src')}
SELECT s.raw AS token, count(*) AS occurrences, any_value(m.chapter) AS chapter,
       any_value(m.kept_as) AS kept_as
FROM src s JOIN cmap m ON m.raw = s.raw
GROUP BY s.raw"""

CODE_BLOCK_ANNOTATION_SQL = f"""
WITH timeline AS ({_timeline_sql(", s.main_block_label")})
SELECT person_id, start, main_code, main_block, main_block_label AS block_label FROM timeline"""


INGEST_EXTRACTS_SQL = f"""
WITH ids AS (
    SELECT person_id, dense_rank() OVER (ORDER BY person_id) AS patient_id
    FROM (SELECT DISTINCT person_id FROM episode_rows WHERE person_id IS NOT NULL)
)
SELECT e.*, i.patient_id, {_age_group('e.age_band')} AS age_group
FROM episode_rows e JOIN ids i ON i.person_id = e.person_id"""

READMISSION_DATASET_SQL = on_timeline("""
SELECT patient_id, row_key, care, department, urgency, sex, patients, age_band, secondary_text,
       secondary_chapters, main_chapter, stay_hours, visit, readmission AS label
FROM timeline""")

DIAGNOSIS_DATASET_SQL = f"""
WITH timeline AS ({TIMELINE_SQL}),
complete AS (
    SELECT patient_id, row_key, care, department, urgency, sex, patients, age_band, secondary_chapters,
           stay_hours, visit, readmission, main_chapter AS label
    FROM timeline
    WHERE patient_id IS NOT NULL AND care IS NOT NULL AND department IS NOT NULL AND urgency IS NOT NULL
      AND sex IS NOT NULL AND patients IS NOT NULL AND age_band IS NOT NULL AND secondary_chapters IS NOT NULL
      AND stay_hours IS NOT NULL AND visit IS NOT NULL AND readmission IS NOT NULL AND main_chapter IS NOT NULL
)
SELECT * FROM complete WHERE label IN (SELECT label FROM complete GROUP BY label HAVING count(*) >= 1001)"""

EXTRACT_QUALITY_REPORT_SQL = f"""
WITH RECURSIVE {DIM_CTES},
src AS (SELECT main_code AS raw FROM episode_rows),
{code_map_cte('cmap', 'src')},
r AS (
    SELECT e.*, {_ts('e.start_text')} AS s, {_ts('e.end_text')} AS t, m.missing, m.known
    FROM episode_rows e JOIN cmap m ON m.raw IS NOT DISTINCT FROM e.main_code
),
copies AS (
    SELECT count(*) AS n FROM episode_rows
    GROUP BY source_file, sheet, person_id, start_text, end_text, main_code, main_text, secondary_text, care,
             department, location, urgency, sex, age_band, year, month, patients, loaded_at
),
episodes AS (
    SELECT count(*) AS n FROM r WHERE person_id IS NOT NULL AND s IS NOT NULL GROUP BY person_id, s
)
SELECT 'person_missing' AS "check", count(*) FILTER (WHERE person_id IS NULL) AS rows FROM r
UNION ALL SELECT 'start_unreadable', count(*) FILTER (WHERE s IS NULL) FROM r
UNION ALL SELECT 'end_unreadable', count(*) FILTER (WHERE t IS NULL) FROM r
UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE t < s) FROM r
UNION ALL SELECT 'main_code_missing', count(*) FILTER (WHERE missing) FROM r
UNION ALL SELECT 'main_code_unknown', count(*) FILTER (WHERE NOT missing AND NOT known) FROM r
UNION ALL SELECT 'sex_invalid', count(*) FILTER (WHERE upper({_strip('sex')}) IS DISTINCT FROM 'M'
                                                 AND upper({_strip('sex')}) IS DISTINCT FROM 'K') FROM r
UNION ALL SELECT 'age_band_invalid', count(*) FILTER (WHERE {_age_group('age_band')} = -1) FROM r
UNION ALL SELECT 'repeated_row', coalesce(sum(n - 1), 0) FROM copies
UNION ALL SELECT 'multi_row_episode', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM episodes"""

HOLDOUT_SPLIT_SQL = f"""
WITH timeline AS ({TIMELINE_SQL}),
u AS (
    SELECT row_key, ('0x' || substr(md5('42:holdout:' || row_key::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS u
    FROM timeline
)
SELECT row_key, row_number() OVER (ORDER BY u, row_key) <= ceil(0.3 * count(*) OVER ()) AS is_test FROM u"""
