-- Every log line with its user's and film's attributes; NULL when unknown.
WITH u AS (
  SELECT user_id, any_value(age) AS age, any_value(gender) AS gender, any_value(occupation) AS occupation,
         any_value(zip_code) AS zip_code
  FROM users GROUP BY user_id
)
SELECT r.seq, r.user_id, r.item_id, r.rating, r.rated_at, u.age, u.gender, u.occupation, u.zip_code,
       f.title, f.release_date
FROM ratings r LEFT JOIN u USING (user_id) LEFT JOIN films f USING (item_id)
