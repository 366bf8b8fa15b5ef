-- Per dump file: page elements, complete pages, cut-off flag, status and usability.
WITH f AS (
  SELECT file_name, count(*) FILTER (WHERE contains(line, '<page>')) AS page_elements,
    count(*) FILTER (WHERE contains(line, '</page>')) AS complete_pages,
    arg_max(line, line_no) AS last_line
  FROM dump_xml_lines GROUP BY file_name
)
SELECT file_name, regexp_extract(file_name, '^([^-]*)-([0-9]{8})', 1) AS edition,
  regexp_extract(file_name, '^([^-]*)-([0-9]{8})', 2) AS version, page_elements, complete_pages,
  trim(last_line, ' ') <> '</mediawiki>' AS truncated, m.status,
  coalesce(m.status = 'done', false) AND trim(last_line, ' ') <> '</mediawiki>' IS FALSE AS usable
FROM f LEFT JOIN dump_manifest m
  ON m.source = regexp_extract(file_name, '^([^-]*)-([0-9]{8})', 1)
 AND m.version = regexp_extract(file_name, '^([^-]*)-([0-9]{8})', 2)
