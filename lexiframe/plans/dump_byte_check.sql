-- Deliveries whose declared byte size differs from the UTF-8 size of the text.
SELECT DISTINCT edition, rev_id, dump_version, text_bytes, strlen(text)::BIGINT AS actual_bytes
FROM page_revisions WHERE text_bytes IS DISTINCT FROM strlen(text)
