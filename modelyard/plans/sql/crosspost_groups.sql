-- File names found in two or more groups of one split, and whether their texts are identical.
WITH m AS (
  SELECT split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS label,
         regexp_extract(path, '^[^/]*/[^/]*/(.*)$', 1) AS message_id, text
  FROM messages
)
SELECT split, message_id, count(*) AS n_groups, list_sort(list(label)) AS groups,
       count(DISTINCT text) = 1 AS same_text
FROM m GROUP BY split, message_id HAVING count(*) >= 2
