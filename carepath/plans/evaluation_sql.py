"""Reference SQL (DuckDB dialect) for evaluation and class-statistics jobs.

Written independently of the Spark plans: AUC from average ranks, average
precision and F1 from explicit cumulative sums and grids.  Tables are views
named after the tables (``binary_scores``, ``class_scores``, ``history_samples``).
"""

from __future__ import annotations

# NaN is tested on the text form: DuckDB's isnan() is not reliable inside
# filters over Parquet scans.
_VALID = """
b AS (SELECT model, fold, (label = 1)::INT AS pos, score FROM binary_scores
      WHERE score IS NOT NULL AND lower(score::VARCHAR) <> 'nan'),
g AS (SELECT model, fold, pos, score FROM b UNION ALL SELECT model, NULL::INT, pos, score FROM b)"""

SUBGROUP_EVALUATION_SQL = """
WITH people AS (
  SELECT row_key, unnest(['sex', 'age_band', 'care', 'urgency']) AS attribute,
         unnest([upper(regexp_replace(sex, '^\\s+|\\s+$', '', 'g')), regexp_replace(age_band, '^\\s+|\\s+$', '', 'g'),
                 regexp_replace(care, '^\\s+|\\s+$', '', 'g'), regexp_replace(urgency, '^\\s+|\\s+$', '', 'g')]) AS value
  FROM episode_rows),
scored AS (
  SELECT model, a.attribute, value, label, score
  FROM (SELECT * FROM binary_scores WHERE score IS NOT NULL AND lower(score::VARCHAR) <> 'nan')
  CROSS JOIN (SELECT unnest(['sex', 'age_band', 'care', 'urgency']) AS attribute) a
  LEFT JOIN people ON row_key = key AND people.attribute = a.attribute),
ranked AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model, attribute, value, score) - 1) / 2.0 AS place
  FROM scored WINDOW w AS (PARTITION BY model, attribute, value ORDER BY score))
SELECT model, attribute, value, count(*) AS rows, count(*) FILTER (label = 1) AS positives,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS rate, avg(score) AS mean_score,
       CASE WHEN count(*) FILTER (label = 1) BETWEEN 1 AND count(*) - 1 THEN
         (sum(place) FILTER (label = 1) - count(*) FILTER (label = 1) * (count(*) FILTER (label = 1) + 1) / 2.0)
         / (count(*) FILTER (label = 1) * (count(*) - count(*) FILTER (label = 1))::DOUBLE) END AS auc
FROM ranked GROUP BY ALL
"""

ROC_AUC_SQL = f"""
WITH {_VALID},
r AS (
    SELECT model, fold, pos,
           rank() OVER (PARTITION BY model, fold ORDER BY score)
           + (count(*) OVER (PARTITION BY model, fold, score) - 1) / 2.0 AS avg_rank
    FROM g
)
SELECT model, fold, sum(pos)::BIGINT AS positives, (count(*) - sum(pos))::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND count(*) > sum(pos)
            THEN (sum(CASE WHEN pos = 1 THEN avg_rank END) - sum(pos) * (sum(pos) + 1) / 2.0)
                 / (sum(pos) * (count(*) - sum(pos))) END AS auc
FROM r GROUP BY model, fold"""

AVERAGE_PRECISION_SQL = f"""
WITH {_VALID},
c AS (SELECT model, fold, score, sum(pos) AS p, count(*) - sum(pos) AS n FROM g GROUP BY model, fold, score),
s AS (
    SELECT *, sum(p) OVER w AS tp, sum(n) OVER w AS fp, sum(p) OVER (PARTITION BY model, fold) AS total
    FROM c WINDOW w AS (PARTITION BY model, fold ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
)
SELECT model, fold, CASE WHEN max(total) > 0 THEN sum(p / total * tp / (tp + fp)) END AS ap
FROM s GROUP BY model, fold"""

BEST_F1_THRESHOLD_SQL = f"""
WITH {_VALID},
grid AS (SELECT i, i * 0.01::DOUBLE AS t FROM range(101) r(i)),
m AS (
    SELECT g.model, g.fold, grid.i, grid.t,
           sum(CASE WHEN g.pos = 1 AND g.score >= grid.t THEN 1 ELSE 0 END) AS tp,
           sum(CASE WHEN g.pos = 0 AND g.score >= grid.t THEN 1 ELSE 0 END) AS fp,
           sum(CASE WHEN g.pos = 1 AND g.score < grid.t THEN 1 ELSE 0 END) AS fn
    FROM g CROSS JOIN grid GROUP BY g.model, g.fold, grid.i, grid.t
),
f AS (
    SELECT model, fold, t, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1, i
    FROM m
)
SELECT model, fold, t AS threshold, f1 FROM (
    SELECT *, row_number() OVER (PARTITION BY model, fold ORDER BY f1 DESC, i) AS k FROM f) WHERE k = 1"""

BEST_F1_EXACT_SQL = f"""
WITH {_VALID},
c AS (SELECT model, score, sum(pos) AS p, count(*) - sum(pos) AS n FROM b GROUP BY model, score),
s AS (
    SELECT *, sum(p) OVER w AS tp, sum(n) OVER w AS fp, sum(p) OVER (PARTITION BY model) AS total
    FROM c WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
),
f AS (
    SELECT model, score, tp / (tp + fp) AS precision, CASE WHEN total > 0 THEN tp / total END AS recall FROM s
)
SELECT model, score AS threshold, 2 * precision * recall / (precision + recall + 1e-12) AS f1, precision, recall
FROM (SELECT *, row_number() OVER (PARTITION BY model
             ORDER BY 2 * precision * recall / (precision + recall + 1e-12) DESC, score) AS k FROM f)
WHERE k = 1"""

IMBALANCE_RATIO_SQL = """
WITH k AS (SELECT DISTINCT key, fold, label FROM binary_scores)
SELECT fold, count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS ratio
FROM k GROUP BY ROLLUP (fold)"""

_CLEAN_CLASSES = """
c AS (SELECT model, fold, label, probs FROM class_scores
      WHERE len(list_filter(probs, lambda x: x IS NULL OR lower(x::VARCHAR) = 'nan')) = 0)"""

CROSS_ENTROPY_SQL = f"""
WITH {_CLEAN_CLASSES},
l AS (SELECT model, fold, -ln(greatest(least(probs[label + 1], 1.0), 1e-15)) AS loss FROM c)
SELECT model, fold, count(*) AS rows, avg(loss) AS cross_entropy FROM l GROUP BY model, fold
UNION ALL
SELECT model, NULL, count(*), avg(loss) FROM l GROUP BY model"""

CONFUSION_MATRIX_SQL = f"""
WITH {_CLEAN_CLASSES},
p AS (SELECT model, label, list_position(probs, list_max(probs)) - 1 AS pred FROM c),
sizes AS (SELECT model, max(len(probs)) AS n FROM class_scores GROUP BY model),
cells AS (SELECT s.model, a.i AS label, b.i AS pred FROM sizes s,
          LATERAL (SELECT unnest(range(s.n)) AS i) a, LATERAL (SELECT unnest(range(s.n)) AS i) b),
counts AS (SELECT model, label, pred, count(*) AS rows FROM p GROUP BY ALL),
full_grid AS (SELECT cells.model, cells.label, cells.pred, coalesce(counts.rows, 0) AS rows
              FROM cells LEFT JOIN counts USING (model, label, pred))
SELECT model, label, pred, rows,
       CASE WHEN sum(rows) OVER (PARTITION BY model, label) > 0
            THEN rows / sum(rows) OVER (PARTITION BY model, label) END AS share_true,
       CASE WHEN sum(rows) OVER (PARTITION BY model, pred) > 0
            THEN rows / sum(rows) OVER (PARTITION BY model, pred) END AS share_pred
FROM full_grid"""

MISSING_CLASSES_SQL = """
WITH expected AS (SELECT DISTINCT model, label FROM class_scores),
folds AS (SELECT DISTINCT model, fold FROM class_scores),
seen AS (SELECT DISTINCT model, fold, label FROM class_scores)
SELECT f.model, f.fold, e.label FROM folds f JOIN expected e USING (model)
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.model = f.model AND s.fold = f.fold AND s.label = e.label)"""

CLASS_DISTRIBUTION_SQL = """
WITH s AS (SELECT task, label, count(*) AS rows FROM history_samples GROUP BY task, label)
SELECT task, label, rows, count(*) OVER t AS classes, max(rows) OVER t AS largest,
       avg(rows) OVER t AS mean_size, median(rows) OVER t AS median_size
FROM s WINDOW t AS (PARTITION BY task)"""

CLASS_WEIGHTS_SQL = """
WITH s AS (SELECT task, label, count(*) AS rows FROM history_samples GROUP BY task, label)
SELECT task, label, rows, sum(rows) OVER (PARTITION BY task) / (count(*) OVER (PARTITION BY task) * rows) AS weight
FROM s"""

STRATIFIED_FOLDS_SQL = """
SELECT sample_id, task, label,
       floor((row_number() OVER w - 1) * 5 / count(*) OVER (PARTITION BY task, label))::INT AS fold
FROM history_samples WINDOW w AS (PARTITION BY task, label ORDER BY sample_id)"""
