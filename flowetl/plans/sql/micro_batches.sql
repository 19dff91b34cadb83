-- micro_batches: expected result, in DuckDB SQL over the tables registered as views under their names.
SELECT DISTINCT topic, "partition", "offset", CAST(1 AS BIGINT) AS batches
FROM flow_messages WHERE topic = 'mobile-flows'
