-- uses: quarterly_series_by_day
SELECT * EXCLUDE (as_of) FROM quarterly_series_by_day WHERE as_of = 'infinity'
