SELECT * EXCLUDE (first_value),
       CASE WHEN json_type(first_value) = 'ARRAY'
             AND len(list_filter(json_type(first_value, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
            THEN json_extract(first_value, '$[*]') END AS records
FROM (
    SELECT * EXCLUDE (body), count(*) AS n_copies,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.*')[1] END AS first_value
    FROM (SELECT 'exchange' AS source, * FROM exchange_responses
          UNION ALL BY NAME
          SELECT 'lookup' AS source, * FROM lookup_responses)
    GROUP BY ALL
)
