-- Heading occurrences per edition, level and exact heading.
WITH snap AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
),
content AS (SELECT * FROM snap WHERE title IS NOT NULL AND NOT (starts_with(title, 'Appendix:') OR starts_with(title, 'Category:') OR starts_with(title, 'Category talk:') OR starts_with(title, 'File:') OR starts_with(title, 'File talk:') OR starts_with(title, 'Help:') OR starts_with(title, 'MediaWiki:') OR starts_with(title, 'MediaWiki talk:') OR starts_with(title, 'Module:') OR starts_with(title, 'Module talk:') OR starts_with(title, 'Talk:') OR starts_with(title, 'Template:') OR starts_with(title, 'Template talk:') OR starts_with(title, 'User:') OR starts_with(title, 'User talk:') OR starts_with(title, 'Wiktionary:') OR starts_with(title, 'Wiktionary talk:'))),
heads AS (
  SELECT edition, page_id, 1 AS level, generate_subscripts(hs, 1) AS ordinal, trim(unnest(hs), ' ') AS heading
  FROM (SELECT edition, page_id, regexp_extract_all(text, '(?m)^={1}([^=]+)={1}', 1) AS hs FROM content WHERE text IS NOT NULL)
  UNION ALL
  SELECT edition, page_id, 2 AS level, generate_subscripts(hs, 1) AS ordinal, trim(unnest(hs), ' ') AS heading
  FROM (SELECT edition, page_id, regexp_extract_all(text, '(?m)^={2}([^=]+)={2}', 1) AS hs FROM content WHERE text IS NOT NULL)
  UNION ALL
  SELECT edition, page_id, 3 AS level, generate_subscripts(hs, 1) AS ordinal, trim(unnest(hs), ' ') AS heading
  FROM (SELECT edition, page_id, regexp_extract_all(text, '(?m)^={3}([^=]+)={3}', 1) AS hs FROM content WHERE text IS NOT NULL)
  UNION ALL
  SELECT edition, page_id, 4 AS level, generate_subscripts(hs, 1) AS ordinal, trim(unnest(hs), ' ') AS heading
  FROM (SELECT edition, page_id, regexp_extract_all(text, '(?m)^={4}([^=]+)={4}', 1) AS hs FROM content WHERE text IS NOT NULL)
)
SELECT edition, level, heading, count(*) AS count FROM heads GROUP BY ALL
