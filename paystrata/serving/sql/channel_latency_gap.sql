-- uses: layers rankings
SELECT * FROM latency_gap
