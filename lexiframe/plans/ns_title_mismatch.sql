-- Current pages whose ns disagrees with the namespace their title prefix names.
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
SELECT edition, page_id, title, ns, title_ns FROM titled WHERE ns IS DISTINCT FROM title_ns
