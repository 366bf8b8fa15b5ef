-- Rows, revisions, repeats, re-deliveries, late rows and status per edition and dump.
WITH versions AS (
  SELECT source AS edition, version, strptime(version, '%Y%m%d') AS dated,
         row_number() OVER (PARTITION BY source ORDER BY version) AS pos
  FROM (SELECT DISTINCT source, version FROM dump_manifest)
),
deliveries AS (SELECT DISTINCT edition, rev_id, dump_version, page_id, rev_ts FROM page_revisions),
expected AS (
  SELECT d.*, (SELECT min(v.version) FROM versions v WHERE v.edition = d.edition AND v.dated > d.rev_ts) AS expected_version
  FROM deliveries d
),
late AS (
  SELECT e.edition, e.rev_id, e.dump_version, e.page_id, e.rev_ts, e.expected_version,
    (SELECT count(*) FROM versions v WHERE v.edition = e.edition AND v.version > e.expected_version
       AND v.version <= e.dump_version)::INTEGER AS versions_late
  FROM expected e WHERE e.dump_version > e.expected_version
),
per AS (
  SELECT edition, dump_version, rev_id, count(*) AS copies FROM page_revisions GROUP BY ALL
),
first_dump AS (SELECT edition, rev_id, min(dump_version) AS fv FROM page_revisions GROUP BY ALL)
SELECT p.edition, p.dump_version, sum(copies)::BIGINT AS rows, count(*) AS distinct_revisions,
  (sum(copies) - count(*))::BIGINT AS repeated,
  count(*) FILTER (WHERE p.dump_version > f.fv) AS redelivered,
  count(*) FILTER (WHERE l.rev_id IS NOT NULL) AS late,
  any_value(m.status) AS status
FROM per p JOIN first_dump f USING (edition, rev_id)
LEFT JOIN late l ON l.edition = p.edition AND l.rev_id = p.rev_id AND l.dump_version = p.dump_version
LEFT JOIN dump_manifest m ON m.source = p.edition AND m.version = p.dump_version
GROUP BY p.edition, p.dump_version
