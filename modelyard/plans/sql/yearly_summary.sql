-- Distinct users, items and lines per UTC calendar year of rated_at.
SELECT CAST(year(timezone('UTC', rated_at)) AS INTEGER) AS year,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_ratings
FROM ratings GROUP BY 1
