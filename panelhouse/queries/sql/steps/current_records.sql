-- uses: decoded_responses
SELECT source, feed, list_id, trade_dt, resp_id,
       generate_subscripts(records, 1) AS pos, unnest(records) AS record
FROM (
    SELECT * FROM decoded_responses WHERE records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, feed, list_id, trade_dt, page_no
                               ORDER BY fetched_at DESC, resp_id DESC) = 1
)
