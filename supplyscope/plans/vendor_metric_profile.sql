-- uses: vendor_chain
SELECT m.Metric,
    CAST(count(m.value) AS BIGINT) AS "count",
    any_value(s.mean) AS mean,
    CASE WHEN count(m.value) >= 2
        THEN sqrt(CAST(sum(CAST(power(m.value - s.mean, 2) AS DECIMAL(38,10))) AS DOUBLE) / (count(m.value) - 1)) END AS std,
    min(m.value) AS "min",
    quantile_cont(m.value, 0.25) AS p25,
    quantile_cont(m.value, 0.5) AS p50,
    quantile_cont(m.value, 0.75) AS p75,
    max(m.value) AS "max"
FROM (
    SELECT 'PerformanceScore' AS Metric, CAST(PerformanceScore AS DOUBLE) AS value FROM vendor_summary
    UNION ALL SELECT 'AdjustedProfit', CAST(AdjustedProfit AS DOUBLE) FROM vendor_summary
    UNION ALL SELECT 'AdjustedMarginPct', CAST(AdjustedMarginPct AS DOUBLE) FROM vendor_summary
    UNION ALL SELECT 'StockTurnover', CAST(StockTurnover AS DOUBLE) FROM vendor_summary
    UNION ALL SELECT 'AvgLeadDays', CAST(AvgLeadDays AS DOUBLE) FROM vendor_summary
    UNION ALL SELECT 'Revenue', CAST(Revenue AS DOUBLE) FROM vendor_summary
) m
JOIN (
    SELECT Metric, CAST(sum(CAST(value AS DECIMAL(30,10))) AS DOUBLE) / count(value) AS mean
    FROM (
        SELECT 'PerformanceScore' AS Metric, CAST(PerformanceScore AS DOUBLE) AS value FROM vendor_summary
        UNION ALL SELECT 'AdjustedProfit', CAST(AdjustedProfit AS DOUBLE) FROM vendor_summary
        UNION ALL SELECT 'AdjustedMarginPct', CAST(AdjustedMarginPct AS DOUBLE) FROM vendor_summary
        UNION ALL SELECT 'StockTurnover', CAST(StockTurnover AS DOUBLE) FROM vendor_summary
        UNION ALL SELECT 'AvgLeadDays', CAST(AvgLeadDays AS DOUBLE) FROM vendor_summary
        UNION ALL SELECT 'Revenue', CAST(Revenue AS DOUBLE) FROM vendor_summary
    ) v
    GROUP BY Metric
) s ON m.Metric = s.Metric
GROUP BY m.Metric
