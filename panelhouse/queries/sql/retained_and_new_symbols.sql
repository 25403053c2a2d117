-- uses: snapshots
SELECT now.base_mt, now.sym_cd, if(count(past.sym_cd) > 0, 'retained', 'new') AS status,
       max(past.base_mt) AS prev_mt,
       coalesce(max(past.base_mt) <> strftime(now.base_dt, '%Y-%m'), false) AS came_back
FROM snapshots AS now
LEFT JOIN snapshots AS past
       ON past.sym_cd = now.sym_cd AND past.sym_obj AND past.base_mt < now.base_mt
WHERE now.sym_obj
GROUP BY now.base_mt, now.base_dt, now.sym_cd
