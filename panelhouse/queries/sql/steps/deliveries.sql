-- Each distinct delivery of all seven feeds; sym_cd is null for a code that is not well-formed.
SELECT * REPLACE (if(isfinite(foreign_pct), foreign_pct, NULL) AS foreign_pct,
                  if(isfinite(float_pct), float_pct, NULL) AS float_pct,
                  coalesce(withdrawn, false) AS withdrawn),
       if(isfinite(coalesce(ret_stk, ret_idx)), coalesce(ret_stk, ret_idx), NULL) AS ret,
       CASE WHEN source = 'index_returns'
                THEN if(regexp_full_match(vendor_cd, 'I\.[0-9]{3}'), vendor_cd, NULL)
            WHEN regexp_full_match(vendor_cd, 'A[0-9A-Z]{6}') THEN vendor_cd[2:] END AS sym_cd,
       count(*) AS n_copies
FROM (
    SELECT 'vendor_daily' AS source, 'daily' AS table_name, 'D' AS series, * FROM vendor_daily
    UNION ALL BY NAME
    SELECT 'vendor_returns' AS source, 'returns' AS table_name, 'D' AS series, * FROM vendor_returns
    UNION ALL BY NAME
    SELECT 'index_returns' AS source, 'returns' AS table_name, 'D' AS series, * FROM index_returns
    UNION ALL BY NAME
    SELECT 'vendor_quarterly' AS source, 'quarterly' AS table_name, 'Q' AS series, *
    FROM vendor_quarterly
    UNION ALL BY NAME
    SELECT 'vendor_provisional' AS source, 'quarterly_prv' AS table_name, 'Q' AS series, *
    FROM vendor_provisional
    UNION ALL BY NAME
    SELECT 'vendor_annual' AS source, 'annual' AS table_name, 'Y' AS series, * FROM vendor_annual
    UNION ALL BY NAME
    SELECT 'vendor_month_end' AS source, 'month_end' AS table_name, 'M' AS series, *
    FROM vendor_month_end
)
GROUP BY ALL
