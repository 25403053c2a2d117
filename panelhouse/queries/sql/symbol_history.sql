-- uses: snapshots
SELECT sym_cd, min(base_mt) AS from_mt, max(base_mt) AS to_mt, count(*)::INT AS n_months,
       sym_nm, mkt_cd, sec_krx, sym_obj,
       max(base_mt) = (SELECT max(base_mt) FROM snapshots) AS is_current
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY sym_cd ORDER BY base_mt) AS spell
    FROM (
        SELECT *, lag([base_mt, sym_nm, mkt_cd, sec_krx, sym_obj::VARCHAR])
                      OVER (PARTITION BY sym_cd ORDER BY base_mt)
                  IS DISTINCT FROM
                  [strftime(base_dt, '%Y-%m'), sym_nm, mkt_cd, sec_krx, sym_obj::VARCHAR] AS starts
        FROM snapshots
    )
)
GROUP BY sym_cd, spell, sym_nm, mkt_cd, sec_krx, sym_obj
