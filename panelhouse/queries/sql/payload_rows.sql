-- uses: decoded_responses
SELECT resp_id, feed, pos,
       unnest(json_keys(record)) AS field_name,
       unnest(json_extract_string(record, '$.*')) AS field_value
FROM (
    SELECT resp_id, feed, (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS record
    FROM decoded_responses WHERE source = 'exchange'
)
