-- uses: annual_series_by_day
SELECT * EXCLUDE (as_of) FROM annual_series_by_day WHERE as_of = 'infinity'
