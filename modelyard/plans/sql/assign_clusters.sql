-- Nearest fixed centre (usable rows with vec_id 0..9) and squared distance for every usable vector.
WITH u AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
), c AS (SELECT vec_id AS cid, v AS cv FROM u WHERE vec_id BETWEEN 0 AND 9),
d AS (
  SELECT u.vec_id, c.cid,
         list_sum(list_transform(range(1, 65), lambda i: (u.v[i] - c.cv[i]) * (u.v[i] - c.cv[i]))) AS dist
  FROM u CROSS JOIN c
)
SELECT vec_id, arg_min(cid, [dist, cid]) AS cluster, min(dist) AS distance FROM d GROUP BY vec_id
