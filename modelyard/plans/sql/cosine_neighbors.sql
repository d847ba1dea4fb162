-- Ten most cosine-similar other usable vectors per vector.
WITH u AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
), nz AS (SELECT vec_id, v, sqrt(list_dot_product(v, v)) AS norm FROM u WHERE list_dot_product(v, v) > 0),
s AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id, list_dot_product(a.v, b.v) / (a.norm * b.norm) AS score
  FROM nz a JOIN nz b ON a.vec_id <> b.vec_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 9) DESC, neighbor_id) AS rank FROM s
)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, score FROM r WHERE rank <= 10
