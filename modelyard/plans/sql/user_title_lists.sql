-- Titles of each user's films in log order joined by ' | '; an unknown film gives ''.
SELECT r.user_id, count(*) AS n_lines, string_agg(coalesce(f.title, ''), ' | ' ORDER BY r.seq) AS titles
FROM ratings r LEFT JOIN films f USING (item_id) GROUP BY r.user_id
