-- uses: usable
-- The clean accounts as they stood on three run days and in the end.
SELECT as_of, source, sym_cd, base_dt, revenue, op_profit, net_income, equity
FROM usable
JOIN (SELECT unnest(['2024-03-02', '2024-04-02', '2024-05-02', 'infinity'])::TIMESTAMP AS as_of)
  ON recv_ts < as_of AND as_of <= replaced_ts
WHERE series IN ('Q', 'Y') AND on_calendar AND NOT withdrawn
