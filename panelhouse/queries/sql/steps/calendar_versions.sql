-- The calendar's entries as known on four days.
SELECT DATE '2024-01-01' AS as_of, series, cal_dt FROM {{calendar_entries as of 2024-01-01}}
UNION ALL SELECT DATE '2024-01-10', series, cal_dt FROM {{calendar_entries as of 2024-01-10}}
UNION ALL SELECT DATE '2024-04-21', series, cal_dt FROM {{calendar_entries as of 2024-04-21}}
UNION ALL SELECT DATE '2024-05-02', series, cal_dt FROM {{calendar_entries as of 2024-05-02}}
