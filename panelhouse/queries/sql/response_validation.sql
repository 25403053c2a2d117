-- uses: decoded_responses
SELECT resp_id, feed, trade_dt,
       CASE WHEN records IS NULL THEN if(count(records) OVER page > 0, 'recovered', 'lost')
            WHEN row_number() OVER (page ORDER BY records IS NULL, fetched_at DESC, resp_id DESC) = 1
                THEN 'current'
            ELSE 'superseded' END AS status,
       len(records)::INT AS n_records, n_copies
FROM decoded_responses WHERE source = 'exchange'
WINDOW page AS (PARTITION BY feed, list_id, trade_dt, page_no)
