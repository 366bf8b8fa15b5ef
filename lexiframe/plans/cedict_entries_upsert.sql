-- Keyed dictionary table after applying every release in order up to 20260502.
WITH lines AS (
  SELECT regexp_extract(file_name, 'cedict_ts-([0-9]{8})', 1) AS release, file_name, line_no,
    CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM cedict_lines
),
parsed AS (
  SELECT *, regexp_extract(line, '([^ ]+)[ \t\n\x0B\f\r]([^ ]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] /([^\n\r\x{85}\x{2028}\x{2029}]*)/', 1) AS traditional, regexp_extract(line, '([^ ]+)[ \t\n\x0B\f\r]([^ ]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] /([^\n\r\x{85}\x{2028}\x{2029}]*)/', 2) AS simplified,
    regexp_extract(line, '([^ ]+)[ \t\n\x0B\f\r]([^ ]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] /([^\n\r\x{85}\x{2028}\x{2029}]*)/', 3) AS pinyin, regexp_extract(line, '([^ ]+)[ \t\n\x0B\f\r]([^ ]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] /([^\n\r\x{85}\x{2028}\x{2029}]*)/', 4) AS glosses,
    regexp_matches(line, '([^ ]+)[ \t\n\x0B\f\r]([^ ]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] /([^\n\r\x{85}\x{2028}\x{2029}]*)/') AS matched, starts_with(line, '#') AS comment
  FROM lines
),
keyed AS (
  SELECT release, traditional, simplified, pinyin, arg_max(glosses, (file_name, line_no)) AS glosses
  FROM parsed WHERE NOT comment AND matched GROUP BY ALL
),
pos AS (SELECT release, row_number() OVER (ORDER BY release) AS p FROM (SELECT DISTINCT release FROM keyed)),
runs AS (
  SELECT k.*, p.p - row_number() OVER (PARTITION BY traditional, simplified, pinyin ORDER BY p.p) AS run
  FROM keyed k JOIN pos p USING (release)
),
last AS (SELECT * FROM runs WHERE release = '20260502')
SELECT l.traditional, l.simplified, l.pinyin, string_split(l.glosses, '/') AS subdefinitions,
  (SELECT min(r.release) FROM runs r WHERE r.traditional = l.traditional AND r.simplified = l.simplified
     AND r.pinyin = l.pinyin AND r.run = l.run) AS first_release
FROM last l
