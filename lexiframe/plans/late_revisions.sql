-- Deliveries later than the first dump dated after the revision.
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
)
SELECT * FROM late
