-- AP@10 of each model's deduplicated list per user against items rated 4 or more.
WITH current_rating AS (
  SELECT user_id, item_id, rating FROM (
    SELECT user_id, item_id, rating,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, seq DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) t
  WHERE rn = 1
), relevant AS (
  SELECT user_id, item_id FROM current_rating WHERE rating >= 4
), n_rel AS (
  SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY user_id
), lists AS (
  SELECT model, user_id, item_id,
         row_number() OVER (PARTITION BY model, user_id ORDER BY min(rank), item_id) AS pos
  FROM recommendations GROUP BY model, user_id, item_id
), hits AS (
  SELECT l.model, l.user_id, l.pos, r.item_id IS NOT NULL AS hit
  FROM lists l LEFT JOIN relevant r USING (user_id, item_id)
), run AS (
  SELECT *, sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY model, user_id ORDER BY pos
                                                       ROWS UNBOUNDED PRECEDING) AS hits_so_far
  FROM hits
), per_list AS (
  SELECT model, user_id,
         coalesce(sum(CASE WHEN hit THEN hits_so_far::DOUBLE / pos END), 0) AS sum_prec,
         coalesce(sum(CASE WHEN hit AND pos <= 10 THEN hits_so_far::DOUBLE / pos END), 0) AS sum_prec_k,
         count(*) FILTER (WHERE hit AND pos <= 10) AS n_hits,
         coalesce(sum(CASE WHEN hit AND pos <= 10 THEN 1 / log2(pos + 1) END), 0) AS dcg
  FROM run GROUP BY model, user_id
), users AS (
  SELECT model, user_id FROM per_list
  UNION
  SELECT m.model, n.user_id FROM (SELECT DISTINCT model FROM recommendations) m CROSS JOIN n_rel n
), per_user AS (
  SELECT u.model, u.user_id, coalesce(n.n_relevant, 0) AS n_relevant, coalesce(p.n_hits, 0) AS n_hits,
         coalesce(p.sum_prec, 0) AS sum_prec, coalesce(p.sum_prec_k, 0) AS sum_prec_k, coalesce(p.dcg, 0) AS dcg
  FROM users u LEFT JOIN per_list p USING (model, user_id) LEFT JOIN n_rel n USING (user_id)
), scored AS (
  SELECT model, user_id, n_relevant, n_hits,
         CASE WHEN n_relevant > 0 THEN sum_prec / n_relevant ELSE 0 END AS ap_full,
         CASE WHEN n_relevant > 0 THEN sum_prec_k / least(n_relevant, 10) ELSE 0 END AS ap_at_k,
         CASE WHEN n_relevant > 0 THEN n_hits / 10.0 ELSE 0 END AS precision_at_k,
         CASE WHEN n_relevant > 0 THEN n_hits::DOUBLE / n_relevant ELSE 0 END AS recall_at_k,
         CASE WHEN n_relevant > 0 THEN dcg / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(n_relevant, 10) + 1) r(i))
              ELSE 0 END AS ndcg_at_k
  FROM per_user
)
SELECT model, user_id, n_relevant::BIGINT AS n_relevant, n_hits::BIGINT AS n_hits, ap_at_k FROM scored
