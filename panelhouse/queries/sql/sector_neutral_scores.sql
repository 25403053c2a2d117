-- uses: factor_values
SELECT base_mt, sym_cd, factor, count(*) OVER peers AS n_peers,
       if(min(amount) OVER peers < max(amount) OVER peers,
          (amount - avg(amount) OVER peers) / stddev_samp(amount) OVER peers, NULL) AS z_score,
       percent_rank() OVER (peers ORDER BY round(amount, 10)) AS pct_rank
FROM factor_values
WINDOW peers AS (PARTITION BY base_mt, factor, coalesce(sec_krx, ''))
