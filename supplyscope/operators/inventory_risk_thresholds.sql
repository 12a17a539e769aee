-- uses: vendor_chain
SELECT p75, p90 FROM risk_thresholds
