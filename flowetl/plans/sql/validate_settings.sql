-- validate_settings: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH l AS (
  SELECT run_name, setting, arg_max(value, set_at) AS value FROM job_settings GROUP BY 1, 2
),
w AS (
  SELECT run_name,
    max(value) FILTER (WHERE setting = 'spark.flowapp.sourceTopic') AS sourceTopic,
    max(value) FILTER (WHERE setting = 'spark.flowapp.groupId') AS groupId,
    max(value) FILTER (WHERE setting = 'spark.flowapp.duration') AS duration,
    max(value) FILTER (WHERE setting = 'spark.flowapp.isAnonymize') AS isAnonymize,
    max(value) FILTER (WHERE setting = 'spark.flowapp.parquetFilePath') AS parquetFilePath,
    max(value) FILTER (WHERE setting = 'spark.flowapp.broker_list') AS broker_list,
    max(value) FILTER (WHERE setting = 'spark.flowapp.columnNumber') AS columnNumber
  FROM l GROUP BY 1
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(duration, '[0-9]+') AND try_cast(duration AS INTEGER) > 0
         THEN try_cast(duration AS INTEGER) END AS interval_seconds,
    CASE WHEN isAnonymize IN ('y', 'Y') THEN true WHEN isAnonymize IN ('n', 'N') THEN false END AS anonymize,
    CASE WHEN columnNumber IS NULL THEN 45
         WHEN regexp_full_match(columnNumber, '[0-9]+') THEN try_cast(columnNumber AS INTEGER) END AS width
  FROM w
)
SELECT run_name, sourceTopic AS topic, groupId AS group_id, interval_seconds, anonymize, width,
  parquetFilePath AS path,
  list_sort(list_distinct(list_filter([
    CASE WHEN sourceTopic IS NULL THEN 'missing:sourceTopic' END,
    CASE WHEN groupId IS NULL THEN 'missing:groupId' END,
    CASE WHEN duration IS NULL THEN 'missing:duration' END,
    CASE WHEN isAnonymize IS NULL THEN 'missing:isAnonymize' END,
    CASE WHEN parquetFilePath IS NULL THEN 'missing:parquetFilePath' END,
    CASE WHEN broker_list IS NULL THEN 'missing:broker_list' END,
    CASE WHEN duration IS NOT NULL AND interval_seconds IS NULL THEN 'bad_duration' END,
    CASE WHEN isAnonymize IS NOT NULL AND anonymize IS NULL THEN 'bad_flag' END,
    CASE WHEN columnNumber IS NOT NULL AND coalesce(width <> 45, true) THEN 'bad_width' END,
    CASE WHEN parquetFilePath = '' THEN 'empty_path' END], lambda x: x IS NOT NULL))) AS problems
FROM t
