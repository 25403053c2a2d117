-- uses: usable, loaded_universe
-- The accounts in a loaded store before and after its repair; stands in for accounts_by_day.
SELECT as_of, source, sym_cd, base_dt, revenue, op_profit, net_income, equity
FROM usable
SEMI JOIN loaded_universe USING (sym_cd)
JOIN (SELECT unnest(['2024-04-02', 'infinity'])::TIMESTAMP AS as_of)
  ON recv_ts < as_of AND as_of <= replaced_ts
WHERE series IN ('Q', 'Y') AND on_calendar AND NOT withdrawn
  AND year(base_dt) BETWEEN if(series = 'Y', 2019, 2021) AND 2023
