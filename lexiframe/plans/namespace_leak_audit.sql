-- Non-content pages that the fixed prefix filter keeps.
WITH snap AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
),
prefixes AS (
  SELECT DISTINCT edition, n || ':' AS prefix, ns_id FROM (
    SELECT edition, ns_id, name AS n FROM wiki_namespaces UNION ALL
    SELECT edition, ns_id, canonical FROM wiki_namespaces) WHERE n <> ''
),
titled AS (
  SELECT s.edition, s.page_id, s.title, s.ns,
    coalesce((SELECT arg_max(p.ns_id, length(p.prefix)) FROM prefixes p
              WHERE p.edition = s.edition AND starts_with(s.title, p.prefix)), 0)::INTEGER AS title_ns
  FROM snap s WHERE s.title IS NOT NULL
)
SELECT edition, page_id, title, title_ns FROM titled WHERE title_ns <> 0 AND title IS NOT NULL AND NOT (starts_with(title, 'Appendix:') OR starts_with(title, 'Category:') OR starts_with(title, 'Category talk:') OR starts_with(title, 'File:') OR starts_with(title, 'File talk:') OR starts_with(title, 'Help:') OR starts_with(title, 'MediaWiki:') OR starts_with(title, 'MediaWiki talk:') OR starts_with(title, 'Module:') OR starts_with(title, 'Module talk:') OR starts_with(title, 'Talk:') OR starts_with(title, 'Template:') OR starts_with(title, 'Template talk:') OR starts_with(title, 'User:') OR starts_with(title, 'User talk:') OR starts_with(title, 'Wiktionary:') OR starts_with(title, 'Wiktionary talk:'))
