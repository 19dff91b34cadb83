-- accepted_rejected_reconciliation: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH msg AS (
  SELECT DISTINCT topic, "partition", "offset", "key", value, "timestamp"
  FROM flow_messages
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
raw AS (
  SELECT topic, "partition", count(*) AS raw_rows FROM flow_messages GROUP BY 1, 2
),
per AS (
  SELECT topic, "partition", count(*) AS messages,
    count(*) FILTER (WHERE coalesce(len(fields) = 45, false)) AS accepted_lenient,
    count(*) FILTER (WHERE value IS NOT NULL AND len(fields) >= 45 AND
      coalesce(regexp_full_match(fields[1], '[+-]?[0-9]+') AND try_cast(fields[1] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[3], '[+-]?[0-9]+') AND try_cast(fields[3] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[4], '[+-]?[0-9]+') AND try_cast(fields[4] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[5], '[+-]?[0-9]+') AND try_cast(fields[5] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[6], '[+-]?[0-9]+') AND try_cast(fields[6] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[7], '[+-]?[0-9]+') AND try_cast(fields[7] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[8], '[+-]?[0-9]+') AND try_cast(fields[8] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[9], '[+-]?[0-9]+') AND try_cast(fields[9] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[12], '[+-]?[0-9]+') AND try_cast(fields[12] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[13], '[+-]?[0-9]+') AND try_cast(fields[13] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[16], '[+-]?[0-9]+') AND try_cast(fields[16] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[21], '[+-]?[0-9]+') AND try_cast(fields[21] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[24], '[+-]?[0-9]+') AND try_cast(fields[24] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[25], '[+-]?[0-9]+') AND try_cast(fields[25] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[26], '[+-]?[0-9]+') AND try_cast(fields[26] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[27], '[+-]?[0-9]+') AND try_cast(fields[27] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[28], '[+-]?[0-9]+') AND try_cast(fields[28] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[29], '[+-]?[0-9]+') AND try_cast(fields[29] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[30], '[+-]?[0-9]+') AND try_cast(fields[30] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[31], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) AND
      coalesce(regexp_full_match(fields[32], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) AND
      coalesce(regexp_full_match(fields[33], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) AND
      coalesce(regexp_full_match(fields[34], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) AND
      coalesce(regexp_full_match(fields[40], '[+-]?[0-9]+') AND try_cast(fields[40] AS BIGINT) IS NOT NULL, false) AND
      coalesce(regexp_full_match(fields[42], '[+-]?[0-9]+') AND try_cast(fields[42] AS BIGINT) IS NOT NULL, false)) AS accepted_strict
  FROM fld GROUP BY 1, 2
)
SELECT per.topic, per."partition", raw_rows, messages, accepted_lenient, accepted_strict,
  messages - accepted_strict AS rejected_strict
FROM per JOIN raw USING (topic, "partition")
