-- uses: holidays_by_day, decoded_responses
SELECT h_day, origin FROM holidays_by_day
WHERE as_of = '2024-04-21' AND list_id = '2024'
   OR as_of = '2024-01-10' AND (h_day < '2024-01-01' OR NOT EXISTS (
          SELECT 1 FROM decoded_responses
          WHERE source = 'lookup' AND feed = 'holidays' AND list_id = '2024'
            AND records IS NOT NULL AND fetched_at < '2024-04-21'))
