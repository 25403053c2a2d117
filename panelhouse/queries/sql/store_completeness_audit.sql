-- uses: monthly_update, snapshots, holidays_by_day
WITH refreshed AS (
    SELECT h_day FROM holidays_by_day WHERE as_of = '2024-05-02' AND list_id = '2024'
), closed AS (
    SELECT h_day FROM holidays_by_day
    WHERE as_of = '2024-04-02' AND (h_day < '2024-01-01' OR NOT EXISTS (FROM refreshed))
    UNION FROM refreshed
), open_days AS (
    SELECT range::DATE AS base_dt FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
    WHERE isodow(range) <= 5 AND range::DATE NOT IN (FROM closed)
), members AS (
    SELECT base_mt, sym_cd, date_trunc('month', base_dt) AS previous,
           unnest(['daily', 'quarterly', 'quarterly_prv', 'annual', 'returns']) AS table_name
    FROM snapshots WHERE sym_obj AND base_mt BETWEEN '2023-01' AND '2024-05'
), needed AS (
    SELECT base_mt, table_name, base_dt
    FROM (SELECT DISTINCT base_mt, previous, table_name FROM members), open_days
    WHERE CASE table_name
        WHEN 'daily' THEN date_trunc('month', base_dt) = previous
        WHEN 'returns' THEN strftime(base_dt, '%Y-%m') = base_mt AND base_dt < '2024-05-02'
        WHEN 'annual' THEN year(base_dt) = year(previous) - 1
        ELSE date_trunc('quarter', base_dt) = date_trunc('quarter', previous) - INTERVAL 3 MONTH END
    QUALIFY table_name IN ('daily', 'returns')
         OR base_dt = max(base_dt) OVER (PARTITION BY base_mt, table_name)
)
SELECT base_mt, sym_cd, table_name, count(base_dt)::INT AS n_needed,
       (count(base_dt) - count(is_stored))::INT AS n_missing,
       min(base_dt) FILTER (is_stored IS NULL) AS first_missing,
       (count(is_stored) - count(amount))::INT AS n_empty
FROM members
LEFT JOIN needed USING (base_mt, table_name)
LEFT JOIN (SELECT *, true AS is_stored FROM monthly_update) USING (table_name, sym_cd, base_dt)
GROUP BY ALL
