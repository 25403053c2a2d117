-- uses: deliveries, calendar_entries
-- A delivery stands as of a day if recv_ts < day <= replaced_ts.
SELECT deliveries.*, entry_no IS NOT NULL AS on_calendar, entry_no,
       coalesce(lead(recv_ts) OVER (PARTITION BY source, sym_cd, base_dt ORDER BY recv_ts, delivery_id),
                'infinity') AS replaced_ts
FROM deliveries
LEFT JOIN calendar_entries AS entries ON entries.series = deliveries.series AND cal_dt = base_dt
WHERE sym_cd IS NOT NULL AND base_dt IS NOT NULL
