-- Optional section groups of current simplewiktionary content pages.
WITH snap AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
),
pages AS (SELECT page_id, title AS token, text FROM snap WHERE edition = 'simplewiktionary' AND title IS NOT NULL AND NOT (starts_with(title, 'Appendix:') OR starts_with(title, 'Category:') OR starts_with(title, 'Category talk:') OR starts_with(title, 'File:') OR starts_with(title, 'File talk:') OR starts_with(title, 'Help:') OR starts_with(title, 'MediaWiki:') OR starts_with(title, 'MediaWiki talk:') OR starts_with(title, 'Module:') OR starts_with(title, 'Module talk:') OR starts_with(title, 'Talk:') OR starts_with(title, 'Template:') OR starts_with(title, 'Template talk:') OR starts_with(title, 'User:') OR starts_with(title, 'User talk:') OR starts_with(title, 'Wiktionary:') OR starts_with(title, 'Wiktionary talk:')))
SELECT page_id,
  list_filter([regexp_extract(text, '(?is)={2} *\Qpronounciation\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qpronunciation\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qpronunciation 2\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "pronunciation",
  list_filter([regexp_extract(text, '(?is)={2} *\Qantonym\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qantonyms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "antonyms",
  list_filter([regexp_extract(text, '(?is)={2} *\Qhomonyms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "homonyms",
  list_filter([regexp_extract(text, '(?is)={2} *\Qhomophone\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qhomophones\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "homophones",
  list_filter([regexp_extract(text, '(?is)={2} *\Qnote\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qnotes\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qnotes of usage\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "notes",
  list_filter([regexp_extract(text, '(?is)={2} *\Qabbreviation\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qalternate spellings\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qalternative forms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qalternative spellings\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qother spelling\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qother spellings\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "otherSpellings",
  list_filter([regexp_extract(text, '(?is)={2} *\Qrelated\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated old words\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated phrases\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated terms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated word\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated word and phrases\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words and expressions\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words and phrases\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words and terms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words or phrases\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words/phrases\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qsee also\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "related",
  list_filter([regexp_extract(text, '(?is)={2} *\Qsynonym\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qsynonyms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "synonyms",
  list_filter([regexp_extract(text, '(?is)={2} *\Qusage\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qusage note\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qusage notes\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qverb usage\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "usage"
FROM pages
