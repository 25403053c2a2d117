-- uses: request_months, trading_calendar
SELECT * FROM (
    SELECT DISTINCT req_id, freq,
           CASE freq WHEN 'M' THEN month_end_dt WHEN 'Q' THEN quarter_end_dt
                     WHEN 'Y' THEN year_end_dt END AS cal_dt
    FROM request_months JOIN trading_calendar AS days ON days.cal_dt = month_ts
    WHERE NOT lagged
) WHERE cal_dt IS NOT NULL
