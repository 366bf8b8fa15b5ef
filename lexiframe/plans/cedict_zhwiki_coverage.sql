-- Whether the Chinese wiki has a current content page per headword.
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
snap AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
),
titles AS (SELECT DISTINCT title FROM snap WHERE edition = 'zhwiktionary' AND title IS NOT NULL AND NOT (starts_with(title, 'Appendix:') OR starts_with(title, 'Category:') OR starts_with(title, 'Category talk:') OR starts_with(title, 'File:') OR starts_with(title, 'File talk:') OR starts_with(title, 'Help:') OR starts_with(title, 'MediaWiki:') OR starts_with(title, 'MediaWiki talk:') OR starts_with(title, 'Module:') OR starts_with(title, 'Module talk:') OR starts_with(title, 'Talk:') OR starts_with(title, 'Template:') OR starts_with(title, 'Template talk:') OR starts_with(title, 'User:') OR starts_with(title, 'User talk:') OR starts_with(title, 'Wiktionary:') OR starts_with(title, 'Wiktionary talk:'))),
heads AS (SELECT DISTINCT traditional, simplified FROM parsed WHERE release = '20260502' AND NOT comment AND matched)
SELECT traditional, simplified,
  traditional IN (SELECT title FROM titles) AS has_traditional,
  simplified IN (SELECT title FROM titles) AS has_simplified
FROM heads
