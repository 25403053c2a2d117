-- uses: snapshots, clean_daily
SELECT base_dt, sym_cd, mkt_cap, (close_px::HUGEINT * shares_out)::DECIMAL(38, 0) AS vendor_cap,
       CASE WHEN mkt_cap IS NULL THEN 'not_listed' WHEN vendor_cap IS NULL THEN 'no_vendor_cap'
            WHEN 100 * abs(vendor_cap - mkt_cap) <= mkt_cap THEN 'match' ELSE 'differs' END AS status
FROM snapshots FULL JOIN clean_daily USING (base_dt, sym_cd)
WHERE base_dt IN (SELECT base_dt FROM snapshots)
