-- uses: snapshots
WITH flags AS (
    SELECT base_mt, strftime(base_dt + INTERVAL 2 MONTH, '%Y-%m') AS next_mt, sym_cd, mkt_cap,
           unnest(['ksp_200', 'ksq_bc', 'sym_obj']) AS flag, unnest([ksp_200, ksq_bc, sym_obj]) AS is_in
    FROM snapshots
), moves AS (
    SELECT coalesce(now.base_mt, past.next_mt) AS base_mt, coalesce(now.flag, past.flag) AS flag,
           now.is_in IS TRUE AS is_member, past.is_in IS TRUE AS was_member,
           now.mkt_cap AS cap, past.mkt_cap AS past_cap
    FROM flags AS now
    FULL JOIN flags AS past
           ON past.next_mt = now.base_mt AND past.sym_cd = now.sym_cd AND past.flag = now.flag
)
SELECT base_mt, flag, count(*) FILTER (is_member) AS n_members,
       count(*) FILTER (is_member > was_member) AS n_entries,
       count(*) FILTER (is_member < was_member) AS n_exits,
       sum(if(is_member > was_member, cap, 0))::DECIMAL(38, 0) AS entry_cap,
       sum(if(is_member < was_member, past_cap, 0))::DECIMAL(38, 0) AS exit_cap
FROM moves
WHERE base_mt IN (SELECT base_mt FROM flags) AND base_mt IN (SELECT next_mt FROM flags)
GROUP BY ALL
