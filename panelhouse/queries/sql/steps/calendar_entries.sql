-- uses: trading_calendar
SELECT series, cal_dt, row_number() OVER (PARTITION BY series ORDER BY cal_dt) AS entry_no
FROM (
    SELECT 'D' AS series, cal_dt FROM trading_calendar WHERE is_trading
    UNION ALL SELECT 'M', cal_dt FROM trading_calendar WHERE cal_dt = month_end_dt
    UNION ALL SELECT 'Q', cal_dt FROM trading_calendar WHERE cal_dt = quarter_end_dt
    UNION ALL SELECT 'Y', cal_dt FROM trading_calendar WHERE cal_dt = year_end_dt
)
