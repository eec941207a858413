WITH hits AS (
    SELECT *, est_taxon_minimizers < 10 AS weak
    FROM ${usable_report_lines} SEMI JOIN ${chosen_reports} USING (sample_id, db, path)
    WHERE rank_code = 'S' AND clade_fragment >= 10 AND est_taxon_minimizers IS NOT NULL
)
SELECT db, taxon, count(*) AS hits, count(*) FILTER (weak) AS weak_hits, weak_hits / count(*) AS weak_share,
       (sum(clade_fragment) FILTER (weak))::BIGINT AS weak_reads,
       first(sample_id ORDER BY clade_fragment DESC, sample_id) FILTER (weak) AS worst_sample
FROM hits
GROUP BY db, taxon
HAVING weak_hits > 0
