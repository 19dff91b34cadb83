-- partition_skew_report: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM flow_messages),
p AS (SELECT topic, "partition", count(*) AS messages FROM d GROUP BY 1, 2)
SELECT topic, "partition", messages, messages / sum(messages) OVER (PARTITION BY topic) AS share FROM p
