-- Every IPA template call of current content pages with language and transcription.
WITH snap AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
),
content AS (SELECT * FROM snap WHERE title IS NOT NULL AND NOT (starts_with(title, 'Appendix:') OR starts_with(title, 'Category:') OR starts_with(title, 'Category talk:') OR starts_with(title, 'File:') OR starts_with(title, 'File talk:') OR starts_with(title, 'Help:') OR starts_with(title, 'MediaWiki:') OR starts_with(title, 'MediaWiki talk:') OR starts_with(title, 'Module:') OR starts_with(title, 'Module talk:') OR starts_with(title, 'Talk:') OR starts_with(title, 'Template:') OR starts_with(title, 'Template talk:') OR starts_with(title, 'User:') OR starts_with(title, 'User talk:') OR starts_with(title, 'Wiktionary:') OR starts_with(title, 'Wiktionary talk:'))),
c AS (
  SELECT edition, page_id, generate_subscripts(a, 1) AS ordinal, unnest(a) AS arguments
  FROM (SELECT edition, page_id, regexp_extract_all(text, '\{\{IPA\|([^{}]*)\}\}', 1) AS a FROM content WHERE text IS NOT NULL)
)
SELECT edition, page_id, ordinal::INTEGER AS ordinal,
  coalesce(nullif(regexp_extract(arguments, '^([A-Za-z-]+)\|', 1), ''),
           nullif(regexp_extract(arguments, '(?:^|\|)(?:lang|sprog)=([^|]*)', 1), ''), '') AS language,
  regexp_extract(arguments, '(?:^|\|)[/\[]([^/\]|]+)[/\]]', 1) AS transcription,
  arguments
FROM c
