-- offset_ledger: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM flow_messages WHERE topic = 'mobile-flows')
SELECT topic, "partition", to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS batch_start, min("offset") AS from_offset,
  max("offset") + 1 AS until_offset, count(*) AS messages
FROM d GROUP BY 1, 2, 3
