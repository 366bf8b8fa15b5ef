-- Glosses of release 20260502 linked to wiki entry tokens of the same word.
WITH lines AS (
  SELECT regexp_extract(file_name, 'cedict_ts-([0-9]{8})', 1) AS release, file_name, line_no,
    CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM cedict_lines
),
parsed AS (
  SELECT *, regexp_extract(line, '([^ ]+)[ \t\n\x0B\f\r]([^ ]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] /([^\n\r\x{85}\x{2028}\x{2029}]*)/', 1) AS traditional, regexp_extract(line, '([^ ]+)[ \t\n\x0B\f\r]([^ ]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] /([^\n\r\x{85}\x{2028}\x{2029}]*)/', 2) AS simplified,
    regexp_extract(line, '([^ ]+)[ \t\n\x0B\f\r]([^ ]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] /([^\n\r\x{85}\x{2028}\x{2029}]*)/', 3) AS pinyin, regexp_extract(line, '([^ ]+)[ \t\n\x0B\f\r]([^ ]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] /([^\n\r\x{85}\x{2028}\x{2029}]*)/', 4) AS glosses,
    regexp_matches(line, '([^ ]+)[ \t\n\x0B\f\r]([^ ]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] /([^\n\r\x{85}\x{2028}\x{2029}]*)/') AS matched, starts_with(line, '#') AS comment
  FROM lines
),
snap AS (
  SELECT edition, page_id, rev_id, rev_ts, ns, title, text, text_bytes, sha1
  FROM page_revisions
  WHERE dump_version <= '20260601'
  QUALIFY row_number() OVER (PARTITION BY edition, page_id ORDER BY rev_ts DESC, rev_id DESC, dump_version ASC) = 1
),
pages AS (SELECT page_id, title AS token, text FROM snap WHERE edition = 'simplewiktionary' AND title IS NOT NULL AND NOT (starts_with(title, 'Appendix:') OR starts_with(title, 'Category:') OR starts_with(title, 'Category talk:') OR starts_with(title, 'File:') OR starts_with(title, 'File talk:') OR starts_with(title, 'Help:') OR starts_with(title, 'MediaWiki:') OR starts_with(title, 'MediaWiki talk:') OR starts_with(title, 'Module:') OR starts_with(title, 'Module talk:') OR starts_with(title, 'Talk:') OR starts_with(title, 'Template:') OR starts_with(title, 'Template talk:') OR starts_with(title, 'User:') OR starts_with(title, 'User talk:') OR starts_with(title, 'Wiktionary:') OR starts_with(title, 'Wiktionary talk:'))),
entries_pos AS (
  SELECT page_id, token, regexp_extract(text, '\{\{IPA\|/([^/]+)/\}\}', 1) AS ipa,
    list_filter([regexp_extract(text, '(?is)={2} *\Qpronounciation\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qpronunciation\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qpronunciation 2\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "pronunciation",
    list_filter([regexp_extract(text, '(?is)={2} *\Qantonym\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qantonyms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "antonyms",
    list_filter([regexp_extract(text, '(?is)={2} *\Qhomonyms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "homonyms",
    list_filter([regexp_extract(text, '(?is)={2} *\Qhomophone\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qhomophones\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "homophones",
    list_filter([regexp_extract(text, '(?is)={2} *\Qnote\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qnotes\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qnotes of usage\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "notes",
    list_filter([regexp_extract(text, '(?is)={2} *\Qabbreviation\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qalternate spellings\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qalternative forms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qalternative spellings\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qother spelling\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qother spellings\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "otherSpellings",
    list_filter([regexp_extract(text, '(?is)={2} *\Qrelated\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated old words\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated phrases\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated terms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated word\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated word and phrases\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words and expressions\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words and phrases\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words and terms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words or phrases\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qrelated words/phrases\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qsee also\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "related",
    list_filter([regexp_extract(text, '(?is)={2} *\Qsynonym\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qsynonyms\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "synonyms",
    list_filter([regexp_extract(text, '(?is)={2} *\Qusage\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qusage note\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qusage notes\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1), regexp_extract(text, '(?is)={2} *\Qverb usage\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)], lambda x: x <> '') AS "usage",
    unnest([
      {'heading': 'abbreviation', 'tag': 'Noun', 'definition': regexp_extract(text, '(?is)={2} *\Qabbreviation\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'acronym', 'tag': 'Noun', 'definition': regexp_extract(text, '(?is)={2} *\Qacronym\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'adjective', 'tag': 'Adjective', 'definition': regexp_extract(text, '(?is)={2} *\Qadjective\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'adjective 1', 'tag': 'Adjective', 'definition': regexp_extract(text, '(?is)={2} *\Qadjective 1\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'adverb', 'tag': 'Adverb', 'definition': regexp_extract(text, '(?is)={2} *\Qadverb\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'auxiliary verb', 'tag': 'Verb', 'definition': regexp_extract(text, '(?is)={2} *\Qauxiliary verb\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'compound determinative', 'tag': 'Determiner', 'definition': regexp_extract(text, '(?is)={2} *\Qcompound determinative\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'conjunction', 'tag': 'Conjunction', 'definition': regexp_extract(text, '(?is)={2} *\Qconjunction\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'contraction', 'tag': 'Unknown', 'definition': regexp_extract(text, '(?is)={2} *\Qcontraction\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'demonstrative determiner', 'tag': 'Determiner', 'definition': regexp_extract(text, '(?is)={2} *\Qdemonstrative determiner\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'determinative', 'tag': 'Determiner', 'definition': regexp_extract(text, '(?is)={2} *\Qdeterminative\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'determiner', 'tag': 'Determiner', 'definition': regexp_extract(text, '(?is)={2} *\Qdeterminer\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'expression', 'tag': 'Other', 'definition': regexp_extract(text, '(?is)={2} *\Qexpression\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'initialism', 'tag': 'Noun', 'definition': regexp_extract(text, '(?is)={2} *\Qinitialism\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'interjection', 'tag': 'Particle', 'definition': regexp_extract(text, '(?is)={2} *\Qinterjection\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'noun', 'tag': 'Noun', 'definition': regexp_extract(text, '(?is)={2} *\Qnoun\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'noun 1', 'tag': 'Noun', 'definition': regexp_extract(text, '(?is)={2} *\Qnoun 1\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'noun 2', 'tag': 'Noun', 'definition': regexp_extract(text, '(?is)={2} *\Qnoun 2\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'noun 3', 'tag': 'Noun', 'definition': regexp_extract(text, '(?is)={2} *\Qnoun 3\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'prefix', 'tag': 'Affix', 'definition': regexp_extract(text, '(?is)={2} *\Qprefix\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'preposition', 'tag': 'Adposition', 'definition': regexp_extract(text, '(?is)={2} *\Qpreposition\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'pronoun', 'tag': 'Pronoun', 'definition': regexp_extract(text, '(?is)={2} *\Qpronoun\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'proper noun', 'tag': 'Noun', 'definition': regexp_extract(text, '(?is)={2} *\Qproper noun\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'suffix', 'tag': 'Affix', 'definition': regexp_extract(text, '(?is)={2} *\Qsuffix\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'symbol', 'tag': 'Other', 'definition': regexp_extract(text, '(?is)={2} *\Qsymbol\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'verb', 'tag': 'Verb', 'definition': regexp_extract(text, '(?is)={2} *\Qverb\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'verb 1', 'tag': 'Verb', 'definition': regexp_extract(text, '(?is)={2} *\Qverb 1\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)},
      {'heading': 'verb 2', 'tag': 'Verb', 'definition': regexp_extract(text, '(?is)={2} *\Qverb 2\E *={2}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)', 1)}
    ]) AS p
  FROM pages
),
entries AS (
  SELECT page_id, p.heading AS heading, token, p.tag AS tag, p.definition AS definition, ipa,
    regexp_extract_all(p.definition, '# *([^\n:]*)\n', 1) AS subdefinitions,
    regexp_extract_all(p.definition, '#: *([^\n]*)', 1) AS examples,
    "pronunciation", "antonyms", "homonyms", "homophones", "notes", "otherSpellings", "related", "synonyms", "usage"
  FROM entries_pos WHERE p.definition <> ''
),
gl AS (
  SELECT DISTINCT gloss, traditional, simplified, pinyin FROM (
    SELECT unnest(string_split(glosses, '/')) AS gloss, traditional, simplified, pinyin
    FROM parsed WHERE release = '20260502' AND NOT comment AND matched) WHERE gloss <> ''
),
tk AS (SELECT DISTINCT page_id, token FROM entries)
SELECT traditional, simplified, pinyin, gloss, page_id, token
FROM gl JOIN tk ON translate(trim(gl.gloss, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = translate(trim(tk.token, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
