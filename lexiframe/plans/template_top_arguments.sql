-- The three most frequent argument strings per template.
WITH snap AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
),
content AS (SELECT * FROM snap WHERE title IS NOT NULL AND NOT (starts_with(title, 'Appendix:') OR starts_with(title, 'Category:') OR starts_with(title, 'Category talk:') OR starts_with(title, 'File:') OR starts_with(title, 'File talk:') OR starts_with(title, 'Help:') OR starts_with(title, 'MediaWiki:') OR starts_with(title, 'MediaWiki talk:') OR starts_with(title, 'Module:') OR starts_with(title, 'Module talk:') OR starts_with(title, 'Talk:') OR starts_with(title, 'Template:') OR starts_with(title, 'Template talk:') OR starts_with(title, 'User:') OR starts_with(title, 'User talk:') OR starts_with(title, 'Wiktionary:') OR starts_with(title, 'Wiktionary talk:'))),
calls AS (
  SELECT edition, page_id, generate_subscripts(ns_, 1) AS ordinal, unnest(ns_) AS name, unnest(as_) AS arguments
  FROM (SELECT edition, page_id, regexp_extract_all(text, '\{\{([^|}]+)((?:\|[^}]*)?)\}\}', 1) AS ns_,
               regexp_extract_all(text, '\{\{([^|}]+)((?:\|[^}]*)?)\}\}', 2) AS as_ FROM content WHERE text IS NOT NULL)
)
SELECT edition, name, rank, arguments, calls FROM (
  SELECT edition, name, arguments, count(*) AS calls,
         row_number() OVER (PARTITION BY edition, name ORDER BY count(*) DESC, arguments ASC) AS rank
  FROM calls GROUP BY edition, name, arguments)
WHERE rank <= 3
