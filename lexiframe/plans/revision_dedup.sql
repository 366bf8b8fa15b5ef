-- One row per revision: first delivering dump, delivery count and its fields.
WITH firsts AS (
  SELECT * FROM page_revisions
  QUALIFY row_number() OVER (PARTITION BY edition, rev_id ORDER BY dump_version) = 1
), counts AS (SELECT edition, rev_id, count(*) AS deliveries FROM page_revisions GROUP BY ALL)
SELECT edition, rev_id, page_id, dump_version AS first_version, deliveries, ns, title, rev_ts, text,
  text_bytes, sha1
FROM firsts JOIN counts USING (edition, rev_id)
