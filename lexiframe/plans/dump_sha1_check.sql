-- Deliveries whose declared SHA-1 differs from the SHA-1 of the text.
SELECT DISTINCT edition, rev_id, dump_version, sha1, sha1(text) AS actual_sha1
FROM page_revisions WHERE sha1 IS DISTINCT FROM sha1(text)
