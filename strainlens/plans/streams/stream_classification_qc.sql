WITH arrivals AS (
    SELECT path, sample_id, modified_at,
           count(DISTINCT db) OVER (PARTITION BY sample_id ORDER BY modified_at) AS databases,
           min(modified_at) OVER (PARTITION BY sample_id) + INTERVAL 168 HOURS AS deadline
    FROM ${report_file_keys} JOIN inbox_files USING (path)
    WHERE sample_id IS NOT NULL
), releases AS (
    SELECT sample_id, min(modified_at) FILTER (databases = 4 AND modified_at <= deadline) AS complete_at,
           if(complete_at IS NULL, 'TIMEOUT', 'COMPLETE') AS gate, coalesce(complete_at, max(deadline)) AS released_at
    FROM arrivals
    GROUP BY sample_id
), seen_files AS (SELECT path FROM arrivals JOIN releases USING (sample_id) WHERE modified_at <= released_at)
SELECT sample_id, gate, released_at, total_reads, contamination_pct, main_taxon_s, main_pct_s,
       contamination_status, myco_status, s16_status
FROM ${qc_of_seen_files} JOIN releases USING (sample_id)
