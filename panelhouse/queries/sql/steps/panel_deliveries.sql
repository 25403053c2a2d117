-- uses: usable
-- The deliveries that can reach the five stored panels.
SELECT table_name, sym_cd, base_dt, coalesce(close_px, ret, revenue)::DOUBLE AS amount,
       (close_px, volume, trd_amt, shares_out, ret,
        revenue, op_profit, net_income, equity, assets)::VARCHAR AS measures,
       source = 'index_returns' AS is_index, recv_ts, replaced_ts
FROM usable
WHERE on_calendar AND NOT withdrawn AND table_name <> 'month_end'
  AND (source <> 'index_returns' OR sym_cd IN ('I.001', 'I.101', 'I.201'))
