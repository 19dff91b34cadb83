-- backfill_dump_to_table: expected result, in DuckDB SQL over the tables registered as views under their names.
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
SELECT
  CAST(xor(coalesce(CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END, 0) & 4294967295, 2147483648) - 2147483648 AS INTEGER) AS probe_id,
  fields[2] AS dst_ip,
  CAST(xor(coalesce(CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS BIGINT) END, 0) & 4294967295, 2147483648) - 2147483648 AS INTEGER) AS dst_port,
  CAST(xor(coalesce(CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS BIGINT) END, 0) & 4294967295, 2147483648) - 2147483648 AS INTEGER) AS egress_interface,
  try(to_timestamp(coalesce(CASE WHEN regexp_full_match(fields[5], '[+-]?[0-9]+') THEN try_cast(fields[5] AS BIGINT) END, 0))) AS flow_end,
  try(to_timestamp(coalesce(CASE WHEN regexp_full_match(fields[6], '[+-]?[0-9]+') THEN try_cast(fields[6] AS BIGINT) END, 0))) AS flow_start,
  CAST(xor(coalesce(CASE WHEN regexp_full_match(fields[7], '[+-]?[0-9]+') THEN try_cast(fields[7] AS BIGINT) END, 0) & 4294967295, 2147483648) - 2147483648 AS INTEGER) AS ingress_interface,
  coalesce(CASE WHEN regexp_full_match(fields[8], '[+-]?[0-9]+') THEN try_cast(fields[8] AS BIGINT) END, 0) AS total_octets,
  coalesce(CASE WHEN regexp_full_match(fields[9], '[+-]?[0-9]+') THEN try_cast(fields[9] AS BIGINT) END, 0) AS total_packets,
  fields[10] AS apn,
  fields[11] AS content_category,
  coalesce(CASE WHEN regexp_full_match(fields[12], '[+-]?[0-9]+') THEN try_cast(fields[12] AS BIGINT) END, 0) AS device_id,
  CAST(xor(coalesce(CASE WHEN regexp_full_match(fields[13], '[+-]?[0-9]+') THEN try_cast(fields[13] AS BIGINT) END, 0) & 4294967295, 2147483648) - 2147483648 AS INTEGER) AS external_rtt,
  fields[14] AS ggsn,
  fields[15] AS http_content_type,
  CAST(xor(coalesce(CASE WHEN regexp_full_match(fields[16], '[+-]?[0-9]+') THEN try_cast(fields[16] AS BIGINT) END, 0) & 4294967295, 2147483648) - 2147483648 AS INTEGER) AS http_file_length,
  fields[17] AS http_language,
  fields[18] AS http_location,
  fields[19] AS http_referer,
  fields[20] AS http_method,
  CAST(xor(coalesce(CASE WHEN regexp_full_match(fields[21], '[+-]?[0-9]+') THEN try_cast(fields[21] AS BIGINT) END, 0) & 4294967295, 2147483648) - 2147483648 AS INTEGER) AS http_status,
  fields[22] AS http_url,
  fields[23] AS http_user_agent,
  coalesce(CASE WHEN regexp_full_match(fields[24], '[+-]?[0-9]+') THEN try_cast(fields[24] AS BIGINT) END, 0) AS imsi,
  coalesce(CASE WHEN regexp_full_match(fields[25], '[+-]?[0-9]+') THEN try_cast(fields[25] AS BIGINT) END, 0) AS in_octets,
  coalesce(CASE WHEN regexp_full_match(fields[26], '[+-]?[0-9]+') THEN try_cast(fields[26] AS BIGINT) END, 0) AS in_packets,
  CAST(xor(coalesce(CASE WHEN regexp_full_match(fields[27], '[+-]?[0-9]+') THEN try_cast(fields[27] AS BIGINT) END, 0) & 4294967295, 2147483648) - 2147483648 AS INTEGER) AS internal_rtt,
  coalesce(CASE WHEN regexp_full_match(fields[28], '[+-]?[0-9]+') THEN try_cast(fields[28] AS BIGINT) END, 0) AS msisdn,
  coalesce(CASE WHEN regexp_full_match(fields[29], '[+-]?[0-9]+') THEN try_cast(fields[29] AS BIGINT) END, 0) AS out_octets,
  coalesce(CASE WHEN regexp_full_match(fields[30], '[+-]?[0-9]+') THEN try_cast(fields[30] AS BIGINT) END, 0) AS out_packets,
  coalesce(CASE WHEN regexp_full_match(fields[31], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN try_cast(regexp_replace(regexp_replace(fields[31], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS FLOAT) END, CAST(0 AS FLOAT)) AS qoe_in_external,
  coalesce(CASE WHEN regexp_full_match(fields[32], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN try_cast(regexp_replace(regexp_replace(fields[32], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS FLOAT) END, CAST(0 AS FLOAT)) AS qoe_in_internal,
  coalesce(CASE WHEN regexp_full_match(fields[33], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN try_cast(regexp_replace(regexp_replace(fields[33], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS FLOAT) END, CAST(0 AS FLOAT)) AS qoe_out_external,
  coalesce(CASE WHEN regexp_full_match(fields[34], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN try_cast(regexp_replace(regexp_replace(fields[34], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS FLOAT) END, CAST(0 AS FLOAT)) AS qoe_out_internal,
  fields[35] AS radio_access_type,
  fields[36] AS server_hostname,
  fields[37] AS service,
  fields[38] AS sgsn,
  fields[39] AS user_location,
  CAST(xor(coalesce(CASE WHEN regexp_full_match(fields[40], '[+-]?[0-9]+') THEN try_cast(fields[40] AS BIGINT) END, 0) & 4294967295, 2147483648) - 2147483648 AS INTEGER) AS protocol,
  fields[41] AS src_ip,
  CAST(xor(coalesce(CASE WHEN regexp_full_match(fields[42], '[+-]?[0-9]+') THEN try_cast(fields[42] AS BIGINT) END, 0) & 4294967295, 2147483648) - 2147483648 AS INTEGER) AS src_port,
  fields[43] AS business_unit,
  fields[44] AS site_name,
  '' AS filename,
  replace(fields[45], chr(0), '') AS load_date
FROM fld WHERE len(fields) = 45
