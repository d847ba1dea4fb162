-- Messages, total and largest UTF-8 byte size per split and group.
SELECT split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS label, count(*) AS n_messages,
       sum(octet_length(encode(text)))::BIGINT AS n_bytes, max(octet_length(encode(text)))::BIGINT AS max_bytes
FROM messages GROUP BY 1, 2
