-- uses: vendor_chain
SELECT VendorNumber,
    CAST(count(LeadDays) AS BIGINT) AS ValidLines,
    CAST(count(*) FILTER (WHERE LeadDays IS NULL) AS BIGINT) AS InvalidLines,
    CASE WHEN count(LeadDays) > 0 THEN CAST(sum(LeadDays) AS DOUBLE) / CAST(count(LeadDays) AS DOUBLE) ELSE 0.0 END AS AvgLeadDays,
    CAST(min(LeadDays) AS BIGINT) AS MinLeadDays,
    CAST(quantile_cont(LeadDays, 0.5) AS DOUBLE) AS MedianLeadDays,
    CAST(max(LeadDays) AS BIGINT) AS MaxLeadDays
FROM p_lead
GROUP BY VendorNumber
