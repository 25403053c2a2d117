-- uses: deliveries
SELECT source AS table_name, strftime(base_dt, '%Y-%m') AS base_period,
       strftime(recv_ts, '%Y-%m') AS recv_period, sum(n_copies)::BIGINT AS n_rows
FROM (
    SELECT source, base_dt, recv_ts, n_copies FROM deliveries
    UNION ALL
    SELECT 'exchange_responses', trade_dt, fetched_at, 1 FROM exchange_responses
)
GROUP BY ALL
