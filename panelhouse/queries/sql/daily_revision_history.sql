-- uses: usable
SELECT sym_cd, base_dt, (row_number() OVER versions)::INT AS version_no, recv_ts AS valid_from,
       lead(recv_ts) OVER versions AS valid_to, close_px, volume, trd_amt, shares_out
FROM (
    SELECT *, [close_px, volume, trd_amt, shares_out] AS measures
    FROM usable WHERE source = 'vendor_daily'
    QUALIFY measures IS DISTINCT FROM
            lag(measures) OVER (PARTITION BY sym_cd, base_dt ORDER BY recv_ts, delivery_id)
)
WINDOW versions AS (PARTITION BY sym_cd, base_dt ORDER BY recv_ts, delivery_id)
