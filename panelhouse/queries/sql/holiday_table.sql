-- uses: holidays_by_day
SELECT h_day, origin FROM holidays_by_day WHERE as_of = 'infinity'
