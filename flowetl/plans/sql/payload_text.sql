-- payload_text: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH msg AS (
  SELECT DISTINCT topic, "partition", "offset", "key", value, "timestamp"
  FROM flow_messages
)
SELECT topic, "partition", "offset", coalesce(try(decode(value)),
             decode(unhex(replace(regexp_replace(regexp_replace(hex(value), '(..)', ' \1', 'g'),
                                                 ' (C0|C1|F[5-9A-F])', ' EFBFBD', 'g'), ' ', '')))) AS payload
FROM msg
