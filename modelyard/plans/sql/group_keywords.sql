-- The ten terms of each group with the highest chi-squared value of message counts.
WITH bodies AS (
  SELECT path, split_part(path, '/', 2) AS label, regexp_extract(text, '(?s)\A(?:[^\n]*\n)*?\r?\n(.*)\z', 1) AS body
  FROM messages
), terms AS (
  SELECT DISTINCT path, label, lower(unnest(regexp_extract_all(body, '[\p{L}\p{N}]+'))) AS term FROM bodies
), inside AS (
  SELECT label, term, count(*) AS a FROM terms
  WHERE term <> 'null' AND NOT regexp_full_match(term, '[0-9]+') GROUP BY label, term
), cells AS (
  SELECT label, term, a::DOUBLE AS a, sum(a) OVER (PARTITION BY term)::DOUBLE - a AS b, size - a AS c, n
  FROM inside
  JOIN (SELECT label, count(*)::DOUBLE AS size, (sum(count(*)) OVER ())::DOUBLE AS n FROM bodies GROUP BY label) USING (label)
), scored AS (
  SELECT label, term, a, n * (a * d - b * c) ^ 2 / ((a + b) * (c + d) * (a + c) * (b + d)) AS score
  FROM (SELECT *, n - a - b - c AS d FROM cells) WHERE a * d > b * c
)
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY round(score, 6) DESC, term))::INT AS rank,
       term, a::BIGINT AS n_messages, score
FROM scored QUALIFY rank <= 10
