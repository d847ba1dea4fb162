-- Test lines (user's first ten valid lines) whose user or item has no base line.
WITH valid AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) <= 10 AS is_test
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
), bu AS (SELECT DISTINCT user_id FROM valid WHERE NOT is_test),
bi AS (SELECT DISTINCT item_id FROM valid WHERE NOT is_test)
SELECT seq, user_id, item_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM bu) AND item_id NOT IN (SELECT item_id FROM bi) THEN 'both'
            WHEN user_id NOT IN (SELECT user_id FROM bu) THEN 'user' ELSE 'item' END AS reason
FROM valid
WHERE is_test AND (user_id NOT IN (SELECT user_id FROM bu) OR item_id NOT IN (SELECT item_id FROM bi))
