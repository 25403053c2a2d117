-- uses: trading_days
WITH bounds AS (
    SELECT bound,
           CASE WHEN regexp_full_match(bound, '[0-9]{4}') THEN INTERVAL 1 YEAR
                WHEN regexp_full_match(bound, '[0-9]{4}-[0-9]{1,2}') THEN INTERVAL 1 MONTH
                WHEN regexp_full_match(bound, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN INTERVAL 1 DAY
           END AS width,
           if(width IS NULL, NULL, try_strptime(bound, ['%Y', '%Y-%m', '%Y-%m-%d', '%Y%m%d'])) AS opens,
           opens + width AS closes
    FROM (SELECT lo AS bound FROM range_requests UNION SELECT hi FROM range_requests)
), spans AS (
    SELECT req_id, lo IS NULL AND hi IS NULL AS is_open,
           coalesce(hi IS NULL AND low.width <> INTERVAL 1 MONTH, false) AS snaps_back,
           CASE WHEN is_open THEN DATE '2000-02-01' WHEN snaps_back THEN DATE '2000-01-01'
                ELSE low.opens END AS from_ts,
           CASE WHEN is_open THEN DATE '2025-01-01' WHEN hi IS NULL THEN low.closes
                ELSE high.closes END AS before_ts
    FROM range_requests
    LEFT JOIN bounds AS low ON low.bound = lo
    LEFT JOIN bounds AS high ON high.bound = hi
)
SELECT req_id, if(snaps_back, latest, earliest) AS first_dt, latest AS last_dt
FROM (
    SELECT *,
           (SELECT min(cal_dt) FROM trading_days
            WHERE cal_dt >= from_ts AND cal_dt < before_ts) AS earliest,
           (SELECT max(cal_dt) FROM trading_days
            WHERE cal_dt >= from_ts AND cal_dt < before_ts) AS latest
    FROM spans
)
