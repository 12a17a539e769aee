-- uses: vendor_chain
SELECT Classification, Revenue, AdjustedProfit
FROM category_summary
ORDER BY AdjustedProfit DESC, Classification ASC
