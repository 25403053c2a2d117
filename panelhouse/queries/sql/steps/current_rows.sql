-- uses: usable
SELECT * FROM usable WHERE replaced_ts = 'infinity' AND NOT withdrawn
