-- Cleaned entries of release 20260502.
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
)
SELECT traditional, simplified, pinyin, traditional AS token, string_split(glosses, '/') AS subdefinitions
FROM parsed WHERE release = '20260502' AND NOT comment
