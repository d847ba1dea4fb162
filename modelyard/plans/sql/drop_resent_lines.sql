-- The first line (smallest seq) of every group of identical lines.
SELECT min(seq) AS seq, user_id, item_id, rating, rated_at
FROM ratings GROUP BY user_id, item_id, rating, rated_at
