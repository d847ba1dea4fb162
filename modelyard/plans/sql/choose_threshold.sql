WITH scored AS (
  SELECT model, label, score, split_part(path, '/', 1) AS split
  FROM class_scores
  WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score) AND path LIKE '%/%'
), thresholds AS (
  SELECT DISTINCT model, score AS threshold FROM scored WHERE split = 'train'
), counted AS (
  SELECT t.model, t.threshold, s.split, count(*) AS n,
         count(*) FILTER (WHERE s.score >= t.threshold AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= t.threshold AND s.label = 0) AS fp,
         count(*) FILTER (WHERE s.score < t.threshold AND s.label = 1) AS fn
  FROM thresholds t JOIN scored s ON s.model = t.model
  GROUP BY ALL
), best AS (
  SELECT model, threshold, 2.0::DOUBLE * tp / (2 * tp + fp + fn) AS train_f1
  FROM counted WHERE split = 'train' AND 2 * tp + fp + fn > 0
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY train_f1 DESC, threshold DESC) = 1
)
SELECT b.model, b.threshold, b.train_f1, coalesce(c.n, 0) AS n_test,
       coalesce(c.tp, 0) AS tp, coalesce(c.fp, 0) AS fp, coalesce(c.fn, 0) AS fn,
       c.tp::DOUBLE / nullif(c.tp + c.fp, 0) AS precision,
       c.tp::DOUBLE / nullif(c.tp + c.fn, 0) AS recall,
       2.0::DOUBLE * c.tp / nullif(2 * c.tp + c.fp + c.fn, 0) AS test_f1
FROM best b LEFT JOIN counted c ON c.model = b.model AND c.threshold = b.threshold AND c.split = 'test'
