-- uses: request_months, trading_calendar
SELECT * FROM (
    SELECT DISTINCT req_id, freq,
           CASE freq WHEN 'Q' THEN quarter_end_dt WHEN 'Y' THEN year_end_dt
                     ELSE month_end_dt END AS cal_dt
    FROM request_months
    JOIN trading_calendar AS days ON days.cal_dt = month_ts - to_months(
        CASE freq WHEN 'ME' THEN 1 WHEN 'M' THEN 2 WHEN 'Q' THEN 4 WHEN 'Y' THEN 13 END)
    WHERE lagged
) WHERE cal_dt IS NOT NULL
