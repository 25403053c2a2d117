-- uses: request_extents, calendar_entries
SELECT req_id, start_dt, end_dt
FROM range_requests
LEFT JOIN (
    SELECT req_id, cal_dt AS start_dt, last_day AS end_dt
    FROM request_extents AS extents
    JOIN calendar_entries AS entries ON entries.series = extents.series
     AND entry_no = first_no - try_cast(coalesce(start_offset, '0') AS BIGINT)
    WHERE regexp_full_match(coalesce(start_offset, '0'), '-?[0-9]{1,9}')
) USING (req_id)
WHERE coalesce(start_offset, '0') NOT IN ('1Y', '2Y')
