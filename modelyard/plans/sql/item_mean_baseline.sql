-- Mean valid rating and line count per item, plus the overall row with item_id NULL.
SELECT item_id, count(*) AS n_lines, avg(rating) AS mean_rating FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5 GROUP BY item_id
UNION ALL
SELECT NULL, count(*), avg(rating) FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5 HAVING count(*) > 0
