-- Sender and subject present; whether the Lines header is a number equal to the body's LF count.
-- Continuation lines are joined after one space with their leading blanks removed; RE2 has no
-- lookahead, so a continuation's trailing blanks are kept when another continuation follows it
-- (the Spark job trims them).
WITH parts AS (
  SELECT path, text,
         regexp_matches(text, '(?s)\A(?:[^\n]*\n)*?\r?\n') AS has_empty,
         regexp_extract(text, '(?s)\A((?:[^\n]*\n)*?)\r?\n', 1) AS head,
         regexp_extract(text, '(?s)\A(?:[^\n]*\n)*?\r?\n(.*)\z', 1) AS body
  FROM messages
), lines AS (
  SELECT path, text, body,
         list_transform(string_split(regexp_replace(CASE WHEN has_empty THEN head ELSE text END,
                                                    '\r?\n[ \t]+', ' ', 'g'), chr(10)),
                        lambda x: regexp_replace(x, '\r\z', '')) AS ls
  FROM parts
), entries AS (
  SELECT path, text, body,
         list_transform(list_filter(ls, lambda x: strpos(x, ':') > 0),
                        lambda x: {'name': lower(split_part(x, ':', 1)),
                              'value': regexp_replace(substr(x, strpos(x, ':') + 1), '^[ \t]+|[ \t]+$', '', 'g')}) AS es
  FROM lines
), firsts AS (
  SELECT path, text, body,
         list_filter(es, lambda e, i: list_position(list_transform(es, lambda y: y.name), e.name) = i) AS es
  FROM entries
)
SELECT path,
       list_contains(list_transform(es, lambda y: y.name), 'from') AS has_from,
       list_contains(list_transform(es, lambda y: y.name), 'subject') AS has_subject,
       list_filter(es, lambda y: y.name = 'lines')[1].value AS lines_value,
       coalesce(regexp_full_match(list_filter(es, lambda y: y.name = 'lines')[1].value, '[0-9]+'), false) AS lines_is_number,
       (length(body) - length(replace(body, chr(10), '')))::BIGINT AS body_lines,
       coalesce(regexp_full_match(list_filter(es, lambda y: y.name = 'lines')[1].value, '[0-9]+')
                AND TRY_CAST(list_filter(es, lambda y: y.name = 'lines')[1].value AS BIGINT)
                    = length(body) - length(replace(body, chr(10), '')), false) AS lines_match
FROM firsts
