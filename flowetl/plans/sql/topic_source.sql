-- topic_source: expected result, in DuckDB SQL over the tables registered as views under their names.
SELECT DISTINCT "key", value, topic, "partition", "offset", "timestamp"
FROM flow_messages WHERE topic = 'mobile-flows'
