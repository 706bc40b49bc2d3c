-- uses: layers
SELECT *, failed_facts / facts AS failure_share,
       failure_share / nullif(sum(failed_facts) OVER whole / sum(facts) OVER whole, 0) AS lift
FROM (
    SELECT channel,
           CASE WHEN processing_time_ms IS NOT NULL
                THEN least(greatest(floor(processing_time_ms / 250) * 250, 0), 3000)::INTEGER
           END AS band_start_ms,
           count(*) AS facts, count(*) FILTER (NOT paid) AS failed_facts
    FROM facts GROUP BY ALL
)
WINDOW whole AS (PARTITION BY channel)
