-- Body of the level-3 'synonyms' section of every current page.
WITH snap AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
)
SELECT edition, page_id, regexp_extract(text, '(?is)={3} *\Qsynonyms\E *={3}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1) AS body FROM snap
