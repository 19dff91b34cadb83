-- hot_key_report: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM flow_messages),
t AS (SELECT topic, count(*) AS total FROM d GROUP BY 1),
k AS (SELECT topic, "key", count(*) AS messages FROM d WHERE "key" IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, decode("key") ASC) AS rank FROM k
)
SELECT r.topic, CAST(rank AS INTEGER) AS rank, decode("key") AS key_text, messages, messages / total AS share
FROM r JOIN t USING (topic) WHERE rank <= 10
