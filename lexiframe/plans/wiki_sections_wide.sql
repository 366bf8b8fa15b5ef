-- Common optional section bodies of current content pages.
WITH snap AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
),
pages AS (SELECT edition, page_id, title AS token, text FROM snap WHERE title IS NOT NULL AND NOT (starts_with(title, 'Appendix:') OR starts_with(title, 'Category:') OR starts_with(title, 'Category talk:') OR starts_with(title, 'File:') OR starts_with(title, 'File talk:') OR starts_with(title, 'Help:') OR starts_with(title, 'MediaWiki:') OR starts_with(title, 'MediaWiki talk:') OR starts_with(title, 'Module:') OR starts_with(title, 'Module talk:') OR starts_with(title, 'Talk:') OR starts_with(title, 'Template:') OR starts_with(title, 'Template talk:') OR starts_with(title, 'User:') OR starts_with(title, 'User talk:') OR starts_with(title, 'Wiktionary:') OR starts_with(title, 'Wiktionary talk:')))
SELECT edition, page_id, regexp_extract(text, '(?is)={2} *\Qpronunciation\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1) AS "pronunciation", regexp_extract(text, '(?is)={2} *\Qsynonyms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1) AS "synonyms", regexp_extract(text, '(?is)={2} *\Qantonyms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1) AS "antonyms", regexp_extract(text, '(?is)={2} *\Qrelated terms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1) AS "related terms", regexp_extract(text, '(?is)={2} *\Qsee also\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1) AS "see also", regexp_extract(text, '(?is)={2} *\Qusage notes\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1) AS "usage notes" FROM pages
