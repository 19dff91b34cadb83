-- duplicate_message_report: expected result, in DuckDB SQL over the tables registered as views under their names.
SELECT topic, "partition", "offset", count(*) AS copies
FROM flow_messages GROUP BY 1, 2, 3 HAVING count(*) >= 2
