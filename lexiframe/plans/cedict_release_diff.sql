-- Entries added, removed or with changed gloss sets between releases 20260105 and 20260502.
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
g AS (SELECT release, traditional, simplified, pinyin, list_sort(list(DISTINCT glosses)) AS gs
      FROM parsed WHERE NOT comment AND matched GROUP BY ALL),
a AS (SELECT * FROM g WHERE release = '20260105'),
b AS (SELECT * FROM g WHERE release = '20260502')
SELECT traditional, simplified, pinyin,
  CASE WHEN a.gs IS NULL THEN 'added' WHEN b.gs IS NULL THEN 'removed' ELSE 'changed' END AS change,
  a.gs AS old_glosses, b.gs AS new_glosses
FROM a FULL JOIN b USING (traditional, simplified, pinyin)
WHERE a.gs IS NULL OR b.gs IS NULL OR a.gs <> b.gs
