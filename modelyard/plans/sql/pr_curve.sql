-- Precision-recall point per model and distinct score (positive: score >= s).
WITH u AS (
  SELECT model, label, score FROM class_scores
  WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), pts AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM u GROUP BY model, score
), cum AS (
  SELECT model, score,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY model) AS p_all
  FROM pts
)
SELECT model, score, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN p_all > 0 THEN tp::DOUBLE / p_all END AS recall
FROM cum
