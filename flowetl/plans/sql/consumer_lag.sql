-- consumer_lag: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH s AS (
  SELECT mzxid, znode_path, data, mtime,
    split_part(znode_path, '/', 3) AS group_id, split_part(znode_path, '/', 5) AS topic,
    data IS NOT NULL AND data <> ''
      AND len(list_filter(string_split(data, ','), lambda e: NOT regexp_full_match(e, '[+-]?[0-9]+:[+-]?[0-9]+'))) = 0
      AS valid
  FROM offset_saves
),
e AS (
  SELECT mzxid, group_id, topic, mtime, u.i AS pos,
    CAST(split_part(u.e, ':', 1) AS BIGINT) AS p, CAST(split_part(u.e, ':', 2) AS BIGINT) AS o
  FROM s, (SELECT unnest(string_split(data, ',')) AS e, generate_subscripts(string_split(data, ','), 1) AS i) u
  WHERE valid
),
pt AS (
  SELECT mzxid, group_id, topic, mtime, CAST(p AS INTEGER) AS "partition", arg_max(o, pos) AS "offset"
  FROM e GROUP BY 1, 2, 3, 4, 5
),
so AS (
  SELECT group_id, topic, "partition",
    arg_max("offset", (mtime, mzxid)) AS from_offset, arg_max(mtime, (mtime, mzxid)) AS saved_at,
    arg_max(mzxid, (mtime, mzxid)) AS mzxid
  FROM pt GROUP BY 1, 2, 3
),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM flow_messages WHERE topic = 'mobile-flows'),
b AS (SELECT "partition", max("offset") + 1 AS latest_offset, count(*) AS n FROM d GROUP BY 1),
g AS (SELECT DISTINCT group_id FROM so WHERE topic = 'mobile-flows'),
pos AS (SELECT group_id, "partition", from_offset FROM so WHERE topic = 'mobile-flows')
SELECT g.group_id, b."partition", b.latest_offset, pos.from_offset,
  b.latest_offset - pos.from_offset AS lag_offsets,
  CASE WHEN pos.from_offset IS NULL THEN b.n
       ELSE (SELECT count(*) FROM d WHERE d."partition" = b."partition" AND d."offset" >= pos.from_offset) END
    AS pending
FROM g CROSS JOIN b LEFT JOIN pos ON pos.group_id = g.group_id AND pos."partition" = b."partition"
