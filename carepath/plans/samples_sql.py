"""Reference SQL (DuckDB dialect) for jobs over history windows and tuning logs.

The pseudo-random value is rebuilt from its definition: the first 13 hex
digits of md5('seed:purpose:key') over 2**52.
"""

from __future__ import annotations


def _u(seed: int, purpose: str, key: str) -> str:
    return f"(('0x' || substr(md5('{seed}:{purpose}:' || {key}::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0)"


SHUFFLE_BATCHES_SQL = f"""
WITH r AS (SELECT sample_id, row_number() OVER (ORDER BY {_u(42, 'shuffle', 'sample_id')}, sample_id) AS position
           FROM history_samples)
SELECT sample_id, position, (position - 1) // 64 AS batch FROM r"""

GROUP_HOLDOUT_SPLIT_SQL = f"""
WITH p AS (SELECT task, patient, max(label) AS stratum, count(*) AS samples FROM history_samples GROUP BY task, patient),
r AS (SELECT *, row_number() OVER (PARTITION BY task, stratum ORDER BY {_u(42, 'group_holdout', 'patient')}, patient) AS k,
             count(*) OVER (PARTITION BY task, stratum) AS n
      FROM p)
SELECT task, patient, stratum, samples, floor((k - 1) * 5 / n) = 0 AS is_test FROM r"""

RANDOM_UNDERSAMPLE_SQL = f"""
WITH s AS (SELECT *, count(*) OVER (PARTITION BY task, label) AS n_c,
                  row_number() OVER (PARTITION BY task, label ORDER BY {_u(0, 'undersample', 'sample_id')}, sample_id) AS k
           FROM history_samples),
t AS (SELECT task, min(n_c) AS target FROM s GROUP BY task)
SELECT sample_id, patient, visit, s.task, seq, length, label FROM s JOIN t USING (task) WHERE k <= target"""

PAD_HISTORY_SAMPLES_SQL = """
SELECT sample_id,
       list_concat(list_transform(range(greatest(15 - len(seq), 0)), lambda i: list_transform(range(10), lambda j: 0.0)),
                   seq) AS padded,
       length, label
FROM history_samples"""

SELECT_TRIALS_SQL = """
WITH v AS (
    SELECT study_id, trial, any_value(learner) AS learner, min(params) AS params,
           avg(metric) FILTER (WHERE metric IS NOT NULL AND lower(metric::VARCHAR) <> 'nan') AS value
    FROM tuning_trials GROUP BY study_id, trial
),
k AS (SELECT * FROM v WHERE value IS NOT NULL),
o AS (
    SELECT *, row_number() OVER w AS idx,
           max(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM k WINDOW w AS (PARTITION BY study_id ORDER BY trial)
),
i AS (SELECT *, max(CASE WHEN before IS NULL OR value > before THEN idx END)
                OVER (PARTITION BY study_id ORDER BY trial ROWS UNBOUNDED PRECEDING) AS last_up FROM o),
b AS (SELECT study_id, trial, value, params,
             row_number() OVER (PARTITION BY study_id ORDER BY value DESC, trial) AS r FROM k)
SELECT s.study_id, any_value(s.learner) AS learner, count(*) AS trials,
       any_value(b.trial) AS best_trial, any_value(b.value) AS best_value, any_value(b.params) AS best_params,
       min(CASE WHEN s.idx - s.last_up >= 5 THEN s.trial END) AS stop_trial
FROM i s JOIN b ON b.study_id = s.study_id AND b.r = 1
GROUP BY s.study_id"""
