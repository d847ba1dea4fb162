-- Trapezoid area under each model's precision-recall curve, starting at recall 0
-- with the first point's precision.
WITH u AS (
  SELECT model, label, score FROM class_scores
  WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), pts AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM u GROUP BY model, score
), cum AS (
  SELECT model, pos, neg,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY model) AS p_all
  FROM pts
), pieces AS (
  SELECT model, pos, neg, p_all,
         tp::DOUBLE / (tp + fp) AS prec,
         CASE WHEN (tp - pos) + (fp - neg) = 0 THEN tp::DOUBLE / (tp + fp)
              ELSE (tp - pos)::DOUBLE / ((tp - pos) + (fp - neg)) END AS prev_prec
  FROM cum
), areas AS (
  SELECT model, sum(pos + neg)::BIGINT AS n, max(p_all) AS p_all,
         sum(CASE WHEN p_all > 0 THEN pos::DOUBLE / p_all * (prec + prev_prec) / 2 END) AS area
  FROM pieces GROUP BY model
)
SELECT m.model, coalesce(a.n, 0)::BIGINT AS n, CASE WHEN a.p_all > 0 THEN a.area END AS area
FROM (SELECT DISTINCT model FROM class_scores) m LEFT JOIN areas a USING (model)
