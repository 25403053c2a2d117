-- uses: panel_deliveries, loaded_universe
SELECT * FROM panel_deliveries
WHERE (is_index OR sym_cd IN (FROM loaded_universe))
  AND CASE table_name WHEN 'daily' THEN base_dt BETWEEN '2022-12-01' AND '2024-03-31'
                      WHEN 'returns' THEN base_dt BETWEEN '2023-01-01' AND '2024-04-30'
                      WHEN 'annual' THEN year(base_dt) BETWEEN 2019 AND 2023
                      ELSE year(base_dt) BETWEEN 2021 AND 2023 END
