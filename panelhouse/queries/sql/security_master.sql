-- uses: sector_listing, index_members, investment_companies, decoded_responses
SELECT strftime(base_dt + INTERVAL 1 MONTH, '%Y-%m') AS base_mt, listing.*,
       coalesce(members.ksp_200, false) AS ksp_200,
       coalesce(members.ksq_bc, false) AS ksq_bc,
       funds.inv_com IS NOT NULL AS inv_com,
       sym_cd LIKE '%0' AND sym_cd NOT LIKE '9%' AND funds.inv_com IS NULL
           AND sym_nm NOT LIKE '%스팩%' AS sym_obj
FROM sector_listing AS listing
LEFT JOIN index_members AS members USING (base_dt, sym_cd, sym_nm)
LEFT JOIN investment_companies AS funds USING (base_dt, sym_cd, sym_nm)
WHERE base_dt NOT IN (
    SELECT trade_dt FROM decoded_responses
    WHERE source = 'exchange' AND (feed = 'listing' AND list_id IN ('STK', 'KSQ')
                                   OR feed = 'funds' AND list_id IN ('12014', '12015', '12016'))
    GROUP BY feed, list_id, trade_dt, page_no HAVING count(records) = 0
)
