-- One kept delivery per poll: earliest received_at, then smallest snapshot_id.
SELECT snapshot_id, appid, map, polled_at, received_at, payload
FROM (SELECT DISTINCT * FROM snapshots)
QUALIFY row_number() OVER (PARTITION BY appid, map, polled_at ORDER BY received_at, snapshot_id) = 1
