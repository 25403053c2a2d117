-- uses: current_records, sector_map
SELECT trade_dt AS base_dt, resp_id, pos,
       replace(record ->> 'ISU_SRT_CD', ',', '') AS sym_cd,
       replace(record ->> 'ISU_ABBRV', ',', '') AS sym_nm,
       replace(record ->> 'MKT_TP_NM', ',', '') AS mkt_cd,
       record ->> 'IDX_IND_NM' AS raw_sector,
       coalesce(target, replace(raw_sector, ',', '')) AS sec_krx,
       target IS NOT NULL AS mapped,
       replace(record ->> 'MKTCAP', ',', '') AS cap_text
FROM current_records LEFT JOIN sector_map ON label = (record ->> 'IDX_IND_NM')
WHERE source = 'exchange' AND feed = 'listing' AND list_id IN ('STK', 'KSQ')
