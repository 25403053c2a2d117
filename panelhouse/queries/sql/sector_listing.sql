-- uses: listing_records
SELECT base_dt, sym_cd, sym_nm, mkt_cd, sec_krx, cap_text::BIGINT AS mkt_cap
FROM listing_records
WHERE sym_cd <> '' AND sym_nm <> '' AND regexp_full_match(cap_text, '[0-9]{1,18}')
QUALIFY row_number() OVER (PARTITION BY base_dt, sym_cd ORDER BY resp_id DESC, pos) = 1
