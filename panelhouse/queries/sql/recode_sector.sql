-- uses: listing_records
SELECT raw_sector, sec_krx, mapped, count(*) AS n_records
FROM listing_records WHERE raw_sector IS NOT NULL GROUP BY ALL
