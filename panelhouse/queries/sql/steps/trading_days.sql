-- uses: calendar_entries
SELECT cal_dt, entry_no AS day_no FROM calendar_entries WHERE series = 'D'
