-- uses: deliveries, usable
SELECT source AS table_name, strftime(recv_ts, '%Y-%m') AS recv_mt, verdict, sum(n)::BIGINT AS n_rows
FROM (
    SELECT source, recv_ts, 'repeat' AS verdict, n_copies - 1 AS n FROM deliveries WHERE n_copies > 1
    UNION ALL
    SELECT source, recv_ts, if(sym_cd IS NULL, 'bad_code', 'no_date'), 1
    FROM deliveries WHERE sym_cd IS NULL OR base_dt IS NULL
    UNION ALL
    SELECT source, recv_ts,
           CASE WHEN replaced_ts <> 'infinity' THEN 'superseded' WHEN withdrawn THEN 'withdrawn'
                WHEN NOT on_calendar THEN 'off_calendar' ELSE 'clean' END, 1
    FROM usable
)
GROUP BY ALL
