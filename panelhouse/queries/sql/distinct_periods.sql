-- uses: resolve_range, trading_days
SELECT req_id, unit, printf('%d-%02d', year_no, last_month) AS period_mt, sum(n)::INT AS n_days
FROM (
    SELECT req_id, year_no, n, unnest(['M', 'Q', 'Y']) AS unit,
           unnest([month_no, (month_no + 2) // 3 * 3, 12]) AS last_month
    FROM (
        SELECT req_id, year(cal_dt) AS year_no, month(cal_dt) AS month_no, count(*) AS n
        FROM resolve_range JOIN trading_days ON cal_dt BETWEEN first_dt AND last_dt GROUP BY ALL
    )
)
GROUP BY ALL
