SELECT data_source, table_catalog, table_schema, table_name, count(*)::INT AS field_count,
    string_agg(concat(column_name, ':', udt_name), ',' ORDER BY ordinal_position, column_name)
        AS fields
FROM (SELECT DISTINCT * FROM db_columns)
GROUP BY ALL
