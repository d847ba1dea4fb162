-- Whether each user row's postal code is ASCII digits only, and the failing columns.
SELECT user_id, zip_code, coalesce(regexp_full_match(zip_code, '[0-9]+'), false) AS is_digits,
       CASE WHEN coalesce(regexp_full_match(zip_code, '[0-9]+'), false) THEN []::VARCHAR[] ELSE ['zip_code'] END AS failing
FROM users
