-- uses: current_records
SELECT trade_dt AS base_dt, record ->> 'ISU_SRT_CD' AS sym_cd, record ->> 'ISU_ABBRV' AS sym_nm,
       bool_or(index_name = '코스피 200') AS ksp_200,
       bool_or(index_name = '코스닥 우량기업부') AS ksq_bc
FROM current_records
JOIN (
    SELECT record ->> 'codeName' AS index_name,
           (record ->> 'full_code') || '/' || (record ->> 'short_code') AS members_id
    FROM current_records
    WHERE source = 'lookup' AND feed = 'index_directory' AND list_id IS NULL
      AND index_name IN ('코스피 200', '코스닥 우량기업부')
    QUALIFY row_number() OVER (PARTITION BY index_name ORDER BY pos) = 1
) ON list_id = members_id
WHERE source = 'exchange' AND feed = 'index_members' AND sym_cd IS NOT NULL AND sym_nm IS NOT NULL
GROUP BY ALL
