SELECT table_name, list(DISTINCT column_name ORDER BY column_name) AS column_names,
       count(DISTINCT column_name)::INT AS n_columns
FROM column_catalogue WHERE to_add AND table_name IS NOT NULL AND column_name IS NOT NULL
GROUP BY table_name
