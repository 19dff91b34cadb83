-- batch_first_date: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH msg AS (
  SELECT DISTINCT topic, "partition", "offset", "key", value, "timestamp"
  FROM flow_messages
  WHERE topic = 'mobile-flows'
),
txt AS (
  -- value as UTF-8 (bytes that can never start a character become U+FFFD), CR and LF as NUL
  SELECT *, replace(replace(coalesce(try(decode(value)),
             decode(unhex(replace(regexp_replace(regexp_replace(hex(value), '(..)', ' \1', 'g'),
                                                 ' (C0|C1|F[5-9A-F])', ' EFBFBD', 'g'), ' ', '')))), chr(13), chr(0)), chr(10), chr(0)) AS s
  FROM msg
),
fld AS (
  -- split at commas, no quoting, trailing empty fields dropped; '' is one empty field
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN s = '' THEN ['']
                 WHEN rtrim(s, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(s, ','), ',') END AS fields
  FROM txt
)
SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS batch_start,
  arg_min(replace(fields[45], chr(0), ''), ("partition", "offset")) AS first_load_date
FROM fld WHERE len(fields) = 45
GROUP BY 1
