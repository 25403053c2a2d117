-- uses: usable
-- Every landed copy of the usable stock returns.
SELECT base_dt, sym_cd, recv_ts, ret, unnest(range(n_copies)) AS copy_no
FROM usable WHERE source = 'vendor_returns'
