-- offset_save_anomalies: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH s AS (
  SELECT mzxid, znode_path, data, split_part(znode_path, '/', 5) AS topic,
    string_split(data, ',') AS entries
  FROM offset_saves
),
chk AS (
  SELECT *,
    len(list_filter(entries, lambda e: NOT regexp_full_match(e, '[+-]?[0-9]+:[+-]?[0-9]+'))) > 0 AS malformed,
    list_transform(list_filter(entries, lambda e: regexp_full_match(e, '[+-]?[0-9]+:[+-]?[0-9]+')),
                   lambda e: CAST(split_part(e, ':', 1) AS BIGINT)) AS parts
  FROM s
),
b AS (
  SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM flow_messages GROUP BY 1, 2
),
ent AS (
  SELECT c.mzxid, c.topic, u.i AS pos, CAST(split_part(u.e, ':', 1) AS BIGINT) AS p,
    CAST(split_part(u.e, ':', 2) AS BIGINT) AS o
  FROM chk c, (SELECT unnest(c.entries) AS e, generate_subscripts(c.entries, 1) AS i) u
  WHERE c.data IS NOT NULL AND c.data <> '' AND NOT c.malformed
),
last AS (SELECT mzxid, topic, p, arg_max(o, pos) AS o FROM ent GROUP BY 1, 2, 3),
ep AS (
  SELECT mzxid,
    list_filter([
      CASE WHEN bool_or(b.lo IS NULL) THEN 'unknown_partition' END,
      CASE WHEN bool_or(last.o < b.lo) THEN 'before_log_start' END,
      CASE WHEN bool_or(last.o > b.hi) THEN 'beyond_log_end' END], lambda x: x IS NOT NULL) AS probs
  FROM last LEFT JOIN b ON b.topic = last.topic AND b."partition" = last.p
  GROUP BY 1
),
allp AS (
  SELECT chk.mzxid, chk.znode_path,
    list_sort(list_distinct(list_concat(
      CASE WHEN data IS NULL THEN ['null_data']
           WHEN data = '' THEN ['empty_data']
           ELSE list_filter([CASE WHEN malformed THEN 'malformed_entry' END,
                             CASE WHEN len(parts) > len(list_distinct(parts)) THEN 'repeated_partition' END],
                            lambda x: x IS NOT NULL) END,
      coalesce(ep.probs, []::VARCHAR[])))) AS problems
  FROM chk LEFT JOIN ep USING (mzxid)
)
SELECT mzxid, znode_path, problems FROM allp WHERE len(problems) > 0
