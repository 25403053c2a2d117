-- uses: current_records
SELECT DISTINCT trade_dt AS base_dt, record ->> 'ISU_SRT_CD' AS sym_cd,
       record ->> 'ISU_NM' AS sym_nm, true AS inv_com
FROM current_records
WHERE source = 'exchange' AND feed = 'funds' AND list_id IN ('12014', '12015', '12016')
  AND sym_cd IS NOT NULL AND sym_nm IS NOT NULL
