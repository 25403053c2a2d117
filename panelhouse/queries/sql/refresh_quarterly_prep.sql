-- uses: quarterly_series_by_day
SELECT * EXCLUDE (as_of) FROM quarterly_series_by_day
WHERE as_of = if(quarter < '202312', DATE '2024-04-02', DATE '2024-05-02')
