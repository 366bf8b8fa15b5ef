-- Pages, content pages, NULL texts and UTF-8 sizes per edition.
WITH snap AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
)
SELECT edition, count(*) AS pages,
  count(*) FILTER (WHERE title IS NOT NULL AND NOT (starts_with(title, 'Appendix:') OR starts_with(title, 'Category:') OR starts_with(title, 'Category talk:') OR starts_with(title, 'File:') OR starts_with(title, 'File talk:') OR starts_with(title, 'Help:') OR starts_with(title, 'MediaWiki:') OR starts_with(title, 'MediaWiki talk:') OR starts_with(title, 'Module:') OR starts_with(title, 'Module talk:') OR starts_with(title, 'Talk:') OR starts_with(title, 'Template:') OR starts_with(title, 'Template talk:') OR starts_with(title, 'User:') OR starts_with(title, 'User talk:') OR starts_with(title, 'Wiktionary:') OR starts_with(title, 'Wiktionary talk:'))) AS content_pages,
  count(*) FILTER (WHERE text IS NULL) AS null_text,
  coalesce(sum(strlen(text)), 0)::BIGINT AS total_bytes,
  max(strlen(text))::BIGINT AS max_bytes
FROM snap GROUP BY edition
