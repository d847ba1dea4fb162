-- Distinct users, distinct items and lines of the whole log.
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_ratings
FROM ratings
