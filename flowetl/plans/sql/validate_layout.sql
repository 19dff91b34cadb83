-- validate_layout: expected result, in DuckDB SQL over the tables registered as views under their names.
WITH r AS (SELECT DISTINCT layout, ordinal, column_name, field_index, data_type FROM record_layouts),
agg AS (
  SELECT layout, count(*) AS n, max(field_index) + 1 AS width,
    list(column_name) AS names, list(field_index) FILTER (WHERE field_index IS NOT NULL) AS fields,
    list(ordinal ORDER BY ordinal) AS ords,
    list('bad_type:' || column_name) FILTER (WHERE data_type NOT IN ('int', 'bigint', 'float', 'string', 'timestamp')
                                             OR data_type IS NULL) AS bad_types
  FROM r GROUP BY 1
)
SELECT layout, CAST(n AS INTEGER) AS columns, CAST(coalesce(width, 0) AS INTEGER) AS width,
  list_sort(list_distinct(list_concat(
    list_transform(list_filter(names, lambda x: len(list_filter(names, lambda y: y = x)) > 1), lambda x: 'duplicate_name:' || x),
    coalesce(bad_types, []::VARCHAR[]),
    CASE WHEN ords <> range(1, CAST(n AS BIGINT) + 1) THEN ['ordinal_gap'] ELSE []::VARCHAR[] END,
    list_transform(list_filter(coalesce(fields, []), lambda x: len(list_filter(fields, lambda y: y = x)) > 1),
                   lambda x: 'field_read_twice:' || x),
    list_transform(list_filter(range(0, coalesce(width, 0)), lambda i: NOT list_contains(coalesce(fields, []), i)),
                   lambda i: 'field_unread:' || i)))) AS problems
FROM agg
