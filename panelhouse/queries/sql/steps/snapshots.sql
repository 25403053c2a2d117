-- uses: security_master, trading_calendar
SELECT * FROM security_master WHERE base_dt IN (SELECT month_end_dt FROM trading_calendar)
