-- uses: calendar_entries
WITH due AS (
    SELECT strftime(range, '%Y-%m') AS base_mt, month(range) AS m,
           year(range)::VARCHAR AS this_year, (year(range) - 1)::VARCHAR AS last_year,
           CASE m WHEN 1 THEN last_year || '09' WHEN 5 THEN last_year || '12'
                  WHEN 7 THEN this_year || '03' WHEN 10 THEN this_year || '06' END AS confirmed,
           CASE WHEN m IN (2, 3, 4) THEN last_year || '12' WHEN m IN (5, 6) THEN this_year || '03'
                WHEN m IN (8, 9) THEN this_year || '06' WHEN m IN (11, 12) THEN this_year || '09'
           END AS provisional,
           CASE WHEN m <= 4 THEN last_year || '09' WHEN m <= 6 THEN last_year || '12'
                WHEN m <= 9 THEN this_year || '03' ELSE this_year || '06' END AS latest
    FROM range(DATE '2000-02-01', DATE '2025-01-01', INTERVAL 1 MONTH)
), quarter_ends AS (
    SELECT strftime(cal_dt, '%Y%m') AS period, cal_dt FROM calendar_entries WHERE series = 'Q'
)
SELECT base_mt,
       (SELECT cal_dt FROM quarter_ends WHERE period = confirmed) AS confirmed_dt,
       (SELECT cal_dt FROM quarter_ends WHERE period = provisional) AS provisional_dt,
       (SELECT cal_dt FROM quarter_ends WHERE period = last_year || '12' AND m = 5) AS annual_dt,
       (SELECT cal_dt FROM quarter_ends WHERE period = latest) AS latest_confirmed_dt,
       (SELECT cal_dt FROM quarter_ends WHERE period = (latest[:4]::INT - 1) || '03') AS lookback_dt,
       coalesce(confirmed, provisional) AS rewrite_from,
       if(m BETWEEN 2 AND 5, last_year, NULL) AS rebuild_year
FROM due
