-- uses: security_master
SELECT * FROM security_master
