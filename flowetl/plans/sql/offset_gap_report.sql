-- offset_gap_report: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM flow_messages),
n AS (
  SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM d
)
SELECT topic, "partition", "offset" + 1 AS gap_from, nxt AS gap_until, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
