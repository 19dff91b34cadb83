-- render_offset_text: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM flow_messages WHERE topic = 'mobile-flows'),
l AS (SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS batch_start, "partition", min("offset") AS from_offset FROM d GROUP BY 1, 2)
SELECT batch_start, string_agg("partition" || ':' || from_offset, ',' ORDER BY "partition") AS offsets_text
FROM l GROUP BY 1
