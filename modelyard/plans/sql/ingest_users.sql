-- One row per user with '' and 'null' in the text columns turned into NULL.
SELECT DISTINCT user_id, age,
       CASE WHEN gender IN ('', 'null') THEN NULL ELSE gender END AS gender,
       CASE WHEN occupation IN ('', 'null') THEN NULL ELSE occupation END AS occupation,
       CASE WHEN zip_code IN ('', 'null') THEN NULL ELSE zip_code END AS zip_code
FROM users
