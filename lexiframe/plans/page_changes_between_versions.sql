-- Pages added or changed between dumps 20260301 and 20260601.
WITH s1 AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260301'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
),
s2 AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
)
SELECT s2.edition, s2.page_id, s2.title,
  CASE WHEN s1.page_id IS NULL THEN 'added' ELSE 'changed' END AS change,
  s1.rev_id AS old_rev_id, s2.rev_id AS new_rev_id
FROM s2 LEFT JOIN s1 USING (edition, page_id)
WHERE s1.page_id IS NULL OR s1.rev_id <> s2.rev_id
