-- uses: deliveries
SELECT date_trunc('hour', recv_ts) AS hour_start, count(*) AS n_deliveries,
       sum(n_copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (sym_cd IS NULL OR base_dt IS NULL) AS n_unusable,
       count(*) FILTER (sym_cd IS NOT NULL AND recv_ts::DATE > base_dt) AS n_late
FROM deliveries WHERE source = 'vendor_daily' GROUP BY ALL
