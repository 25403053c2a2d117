-- uses: decoded_responses
-- The holiday table as it stood on some run days and in the end.
SELECT as_of, list_id, origin, try_strptime(day_text, ['%Y-%m-%d', '%Y%m%d'])::DATE AS h_day
FROM (
    WITH run_days AS (
        SELECT unnest(['2024-01-01', '2024-01-10', '2024-04-02', '2024-04-21', '2024-05-02',
                       'infinity'])::DATE AS as_of
    )
    SELECT as_of, list_id, 'exchange' AS origin, unnest(records) ->> 'calnd_dd' AS day_text
    FROM (
        SELECT * FROM decoded_responses JOIN run_days ON fetched_at < as_of
        WHERE source = 'lookup' AND feed = 'holidays' AND records IS NOT NULL
          AND list_id IN (SELECT range::VARCHAR FROM range(2009, 2025))
        QUALIFY row_number() OVER (PARTITION BY as_of, list_id
                                   ORDER BY fetched_at DESC, resp_id DESC) = 1
    )
    UNION ALL
    SELECT unnest((SELECT list(as_of) FROM run_days)), NULL, 'manual', h_day FROM manual_holidays
)
WHERE regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND h_day IS NOT NULL
