-- offsets_at_time: expected result, in DuckDB SQL over the tables registered as views under their names.
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS latest_offset,
  coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-02-09 00:00:00+00'), max("offset") + 1) AS offset_at_time
FROM flow_messages GROUP BY 1, 2
