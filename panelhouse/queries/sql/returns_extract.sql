-- uses: clean_returns, universe_symbols
SELECT base_dt, sym_cd, ret FROM clean_returns
WHERE base_dt BETWEEN '2023-07-01' AND '2024-06-30'
  AND if(is_index, sym_cd IN ('I.001', 'I.101', 'I.201'),
         sym_cd IN (SELECT sym_cd FROM universe_symbols))
ORDER BY base_dt, sym_cd
