-- Accuracy, precision and recall at 0.5 and both curve areas per model.
WITH u AS (
  SELECT model, label, score FROM class_scores
  WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), counts AS (
  SELECT m.model,
         count(u.model) AS n,
         count(*) FILTER (WHERE (CASE WHEN u.score >= 0.5 THEN 1 ELSE 0 END) = u.label) AS right_n,
         count(*) FILTER (WHERE u.score >= 0.5 AND u.label = 1) AS tp,
         count(*) FILTER (WHERE u.score >= 0.5 AND u.label <> 1) AS fp,
         count(*) FILTER (WHERE u.score < 0.5 AND u.label = 1) AS fn
  FROM (SELECT DISTINCT model FROM class_scores) m LEFT JOIN u USING (model)
  GROUP BY m.model
), pts AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM u GROUP BY model, score
), cum AS (
  SELECT model, pos, neg,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY model) AS p_all,
         sum(neg) OVER (PARTITION BY model) AS n_all
  FROM pts
), pieces AS (
  SELECT model, pos, neg, tp, p_all, n_all,
         tp::DOUBLE / (tp + fp) AS prec,
         CASE WHEN (tp - pos) + (fp - neg) = 0 THEN tp::DOUBLE / (tp + fp)
              ELSE (tp - pos)::DOUBLE / ((tp - pos) + (fp - neg)) END AS prev_prec
  FROM cum
), areas AS (
  SELECT model, max(p_all) AS p_all, max(n_all) AS n_all,
         sum(CASE WHEN p_all > 0 THEN pos::DOUBLE / p_all * (prec + prev_prec) / 2 END) AS pr,
         sum(CASE WHEN p_all > 0 AND n_all > 0
                  THEN neg::DOUBLE / n_all * (tp::DOUBLE / p_all + (tp - pos)::DOUBLE / p_all) / 2 END) AS roc
  FROM pieces GROUP BY model
)
SELECT c.model, c.n,
       CASE WHEN c.n > 0 THEN c.right_n::DOUBLE / c.n END AS accuracy,
       CASE WHEN c.tp + c.fp > 0 THEN c.tp::DOUBLE / (c.tp + c.fp) END AS precision,
       CASE WHEN c.tp + c.fn > 0 THEN c.tp::DOUBLE / (c.tp + c.fn) END AS recall,
       CASE WHEN a.p_all > 0 THEN a.pr END AS auc_pr,
       CASE WHEN a.p_all > 0 AND a.n_all > 0 THEN a.roc END AS auc_roc
FROM counts c LEFT JOIN areas a USING (model)
