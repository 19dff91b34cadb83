-- producer_retry_report: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH msg AS (
  SELECT DISTINCT topic, "partition", "offset", "key", value, "timestamp"
  FROM flow_messages
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM msg WHERE value IS NOT NULL
GROUP BY topic, "partition", value, "key"
HAVING count(*) >= 2
