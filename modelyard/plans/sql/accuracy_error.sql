-- Share of right and wrong 0/1 predictions per model; positive when score >= 0.5.
WITH u AS (
  SELECT model, label, score,
         label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AS ok
  FROM class_scores
), agg AS (
  SELECT model,
         count(*) FILTER (WHERE ok) AS n,
         count(*) FILTER (WHERE ok AND (CASE WHEN score >= 0.5 THEN 1 ELSE 0 END) = label) AS right_n
  FROM u GROUP BY model
)
SELECT model, n,
       CASE WHEN n > 0 THEN right_n::DOUBLE / n END AS accuracy,
       CASE WHEN n > 0 THEN 1 - right_n::DOUBLE / n END AS error
FROM agg
