-- Non-missing occupation values outside the occupation list, with their user counts.
WITH u AS (SELECT DISTINCT user_id, occupation FROM users)
SELECT occupation, count(DISTINCT user_id) AS n_users
FROM u
WHERE occupation IS NOT NULL AND occupation NOT IN ('', 'null')
  AND occupation NOT IN (SELECT occupation FROM occupations)
GROUP BY occupation
