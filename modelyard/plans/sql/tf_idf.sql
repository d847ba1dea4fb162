-- tf, df and tf * ln((N + 1) / (df + 1)) per message and kept term.
WITH b AS (
  SELECT path, regexp_extract(text, '(?s)\A(?:[^\n]*\n)*?\r?\n(.*)\z', 1) AS body FROM messages
), t AS (
  SELECT path, lower(unnest(regexp_extract_all(body, '[\p{L}\p{N}]+'))) AS term FROM b
), c AS (
  SELECT path, term, count(*) AS tf FROM t
  WHERE term <> 'null' AND NOT regexp_full_match(term, '[0-9]+') GROUP BY path, term
), d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
n AS (SELECT count(DISTINCT path) AS n FROM c)
SELECT c.path, c.term, c.tf, d.df, c.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS weight
FROM c JOIN d USING (term) CROSS JOIN n
