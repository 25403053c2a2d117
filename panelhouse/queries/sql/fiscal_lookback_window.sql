-- uses: request_extents, calendar_entries
SELECT req_id, start_dt, end_dt, (date_diff('quarter', start_dt, end_dt) + 1)::INT AS n_quarters
FROM range_requests
LEFT JOIN (
    SELECT req_id, cal_dt AS start_dt, last_day AS end_dt
    FROM request_extents JOIN calendar_entries USING (series)
    WHERE series = 'Q' AND month(cal_dt) = 3
      AND year(cal_dt) = year(first_day) - if(start_offset = '1Y', 1, 2)
) USING (req_id)
WHERE start_offset IN ('1Y', '2Y')
