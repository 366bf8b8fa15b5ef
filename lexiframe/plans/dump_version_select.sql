-- Newest done version per source.
SELECT source, max(version) AS version, arg_max(published_at, version) AS published_at
FROM dump_manifest WHERE status = 'done' GROUP BY source
