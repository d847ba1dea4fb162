-- Trapezoid area under each model's ROC curve from (0, 0); NULL when a class is absent.
WITH u AS (
  SELECT model, label, score FROM class_scores
  WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), pts AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM u GROUP BY model, score
), cum AS (
  SELECT model, pos, neg,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(pos) OVER (PARTITION BY model) AS p_all,
         sum(neg) OVER (PARTITION BY model) AS n_all
  FROM pts
), areas AS (
  SELECT model, sum(pos + neg)::BIGINT AS n, max(p_all) AS p_all, max(n_all) AS n_all,
         sum(CASE WHEN p_all > 0 AND n_all > 0
                  THEN neg::DOUBLE / n_all * (tp::DOUBLE / p_all + (tp - pos)::DOUBLE / p_all) / 2 END) AS auc
  FROM cum GROUP BY model
)
SELECT m.model, coalesce(a.n, 0)::BIGINT AS n, CASE WHEN a.p_all > 0 AND a.n_all > 0 THEN a.auc END AS auc
FROM (SELECT DISTINCT model FROM class_scores) m LEFT JOIN areas a USING (model)
