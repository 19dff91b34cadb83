-- daily_volume_by_site: expected result, in DuckDB SQL over the tables registered as views under their names.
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
),
rec AS (
  SELECT replace(fields[45], chr(0), '') AS load_date, fields[44] AS site_name, fields[43] AS business_unit,
    coalesce(CASE WHEN regexp_full_match(fields[8], '[+-]?[0-9]+') THEN try_cast(fields[8] AS BIGINT) END, 0) AS total_octets, coalesce(CASE WHEN regexp_full_match(fields[25], '[+-]?[0-9]+') THEN try_cast(fields[25] AS BIGINT) END, 0) AS in_octets, coalesce(CASE WHEN regexp_full_match(fields[29], '[+-]?[0-9]+') THEN try_cast(fields[29] AS BIGINT) END, 0) AS out_octets, coalesce(CASE WHEN regexp_full_match(fields[28], '[+-]?[0-9]+') THEN try_cast(fields[28] AS BIGINT) END, 0) AS msisdn
  FROM fld WHERE len(fields) = 45
)
SELECT load_date, site_name, business_unit, count(*) AS flows, sum(total_octets) AS total_octets,
  sum(in_octets) AS in_octets, sum(out_octets) AS out_octets, count(DISTINCT msisdn) AS subscribers
FROM rec GROUP BY 1, 2, 3
