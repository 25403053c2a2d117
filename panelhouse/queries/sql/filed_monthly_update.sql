-- uses: monthly_update
-- How the landed rows are partitioned changes no result.
FROM monthly_update
