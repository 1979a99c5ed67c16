WITH fields AS (
    SELECT unnest(json_keys(r)) AS field_name, unnest(r -> '$.*') AS value
    FROM (SELECT unnest(records) AS r FROM quote_file_records)
), kinds AS (
    SELECT field_name,
           CASE json_type(value)
               WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct' WHEN 'DOUBLE' THEN 'double'
               ELSE if(TRY_CAST(value::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint') END AS kind
    FROM fields
)
SELECT field_name,
       CASE WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS field_type,
       count(kind) AS filled_count,
       field_name IN ('Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume', 'company') AS is_declared
FROM kinds
GROUP BY field_name
