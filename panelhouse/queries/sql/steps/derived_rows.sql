-- uses: quarterly_series_by_day, annual_series_by_day
SELECT 'quarterly_prep' AS table_name, * RENAME (quarter AS period) FROM quarterly_series_by_day
UNION ALL BY NAME
SELECT 'annual_prep' AS table_name, * RENAME (year AS period) FROM annual_series_by_day
