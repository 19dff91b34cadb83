-- parse_offset_text: expected result, in DuckDB SQL over the tables registered as views under their names.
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
)
SELECT mzxid, group_id, topic, "partition", "offset" FROM pt
