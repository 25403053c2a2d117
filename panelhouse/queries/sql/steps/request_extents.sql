-- uses: prior_month_days, prior_period_ends, range_days, range_period_ends, calendar_entries
SELECT req_id, series, start_offset, first_day, last_day, entry_no AS first_no
FROM (
    SELECT req_id, min(cal_dt) AS first_day, max(cal_dt) AS last_day
    FROM (FROM prior_month_days UNION ALL BY NAME FROM prior_period_ends
          UNION ALL BY NAME FROM range_days UNION ALL BY NAME FROM range_period_ends)
    GROUP BY req_id
)
JOIN range_requests USING (req_id)
JOIN calendar_entries ON series = coalesce(freq, 'D') AND cal_dt = first_day
