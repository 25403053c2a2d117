-- uses: resolve_range, snapshots
WITH asked AS (
    SELECT req_id, strftime(first_dt, '%Y-%m') AS first_mt, strftime(last_dt, '%Y-%m') AS last_mt
    FROM resolve_range WHERE first_dt IS NOT NULL
), covered AS (
    FROM (SELECT DISTINCT first_mt, last_mt FROM asked)
    JOIN snapshots ON base_mt BETWEEN first_mt AND last_mt
), sizes AS (
    SELECT first_mt, last_mt, n_months, count_if(n_eligible > 0) AS n_any,
           count_if(n_eligible = n_months) AS n_all
    FROM (SELECT first_mt, last_mt, sym_cd, count_if(sym_obj) AS n_eligible FROM covered GROUP BY ALL)
    JOIN (SELECT first_mt, last_mt, count(DISTINCT base_mt) AS n_months FROM covered GROUP BY ALL)
         USING (first_mt, last_mt)
    GROUP BY ALL
)
SELECT req_id, coalesce(n_months, 0)::INT AS n_snapshots, coalesce(n_any, 0)::BIGINT AS n_symbols,
       coalesce(n_all, 0)::BIGINT AS n_throughout
FROM asked LEFT JOIN sizes USING (first_mt, last_mt)
