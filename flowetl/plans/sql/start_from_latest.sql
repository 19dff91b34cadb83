-- start_from_latest: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM flow_messages WHERE topic = 'mobile-flows'),
st AS (
  SELECT "partition", coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-02-09 00:00:00+00'), max("offset") + 1) AS s
  FROM d GROUP BY 1
)
SELECT d.topic, d."partition", d."offset" FROM d JOIN st USING ("partition") WHERE d."offset" >= st.s
