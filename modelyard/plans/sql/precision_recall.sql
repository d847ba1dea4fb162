-- Confusion counts, precision and recall per model at thresholds 0.1 .. 0.9.
WITH u AS (
  SELECT model, label, score FROM class_scores
  WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), t AS (
  SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold
), c AS (
  SELECT model, threshold,
         count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn,
         count(*) FILTER (WHERE label = 0 AND score < threshold) AS tn
  FROM u CROSS JOIN t GROUP BY model, threshold
)
SELECT model, threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall
FROM c
