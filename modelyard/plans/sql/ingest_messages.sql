-- Split, group label and file name of every message from its path.
SELECT split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS label,
       regexp_extract(path, '^[^/]*/[^/]*/(.*)$', 1) AS message_id, text
FROM messages
