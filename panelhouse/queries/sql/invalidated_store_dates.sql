-- uses: calendar_versions, usable, security_master
WITH old AS (
    SELECT series, cal_dt AS base_dt FROM calendar_versions WHERE as_of = '2024-01-01'
), new AS (
    -- A refresh replaces only the current year.
    SELECT series, cal_dt AS base_dt FROM calendar_versions
    WHERE as_of = if(year(cal_dt) < 2024, '2024-01-01', '2024-05-02')::DATE
), members AS (
    FROM security_master SEMI JOIN (FROM old WHERE series = 'M') USING (base_dt)
    WHERE base_mt BETWEEN '2023-01' AND '2024-05'
), stored AS (
    SELECT 'month_end' AS table_name, 'M' AS series, base_dt FROM members
    UNION ALL
    SELECT table_name, series, base_dt FROM usable SEMI JOIN old USING (series, base_dt)
    WHERE recv_ts < '2024-05-02' AND replaced_ts >= '2024-05-02' AND NOT withdrawn
      AND (sym_cd IN ('I.001', 'I.101', 'I.201') OR sym_cd IN (SELECT sym_cd FROM members WHERE sym_obj))
      AND CASE table_name WHEN 'month_end' THEN false
                          WHEN 'daily' THEN base_dt BETWEEN '2022-12-01' AND '2024-04-30'
                          WHEN 'returns' THEN base_dt BETWEEN '2023-01-01' AND '2024-05-31'
                          WHEN 'annual' THEN year(base_dt) BETWEEN 2019 AND 2023
                          ELSE base_dt BETWEEN '2021-01-01' AND '2024-03-31' END
)
SELECT DATE '2024-05-02' AS run_dt, table_name, base_dt, 'invalidated' AS effect, count(*) AS n_rows
FROM stored ANTI JOIN new USING (series, base_dt) GROUP BY ALL
UNION ALL
SELECT DATE '2024-05-02', table_name, base_dt, 'admitted', 0
FROM (FROM new EXCEPT FROM old)
JOIN (SELECT table_name, series, max(base_dt) AS last_dt FROM stored GROUP BY ALL) USING (series)
WHERE base_dt <= if(series = 'D', last_dt, last_day(last_dt))
