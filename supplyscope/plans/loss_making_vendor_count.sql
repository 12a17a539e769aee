-- uses: vendor_chain
SELECT CAST(count(*) FILTER (WHERE AdjustedProfit < 0) AS BIGINT) AS loss_making_vendors,
    CAST(count(*) AS BIGINT) AS vendors
FROM vendor_rollup
