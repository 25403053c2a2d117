-- uses: annual_series_by_day
SELECT * EXCLUDE (as_of) FROM annual_series_by_day
WHERE year < '2023' AND as_of = '2024-03-02' OR year = '2023' AND as_of = '2024-04-02'
