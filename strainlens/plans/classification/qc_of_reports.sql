-- The enclosing statement defines reports and their usable lines.
WITH ranks AS (
    SELECT * FROM ${list_texts_of_reports}
    LEFT JOIN (SELECT * FROM ${taxon_shares_of_reports} WHERE place = 1) USING (sample_id, db, rank_code)
), verdicts AS (
    SELECT sample_id, db,
           CASE WHEN count(line_no) = 0 THEN 'EMPTY_REPORT'
                WHEN bool_or(rank_code = 'S' OR (db = 'myco' AND rank_code IN ('G1', 'S1'))) THEN 'OK'
                ELSE 'NO_TAXA' END AS verdict
    FROM reports LEFT JOIN lines USING (sample_id, db)
    GROUP BY sample_id, db
)
SELECT c.sample_id,
       g1.taxon AS main_taxon_g1, g1.pct AS main_pct_g1, (g1.ratio > 0.95e0) IS TRUE AS isolate95_g1,
       (g1.ratio >= 0.9e0) IS TRUE AS isolate90_g1, g1.list_text AS list_g1,
       s.taxon AS main_taxon_s, s.pct AS main_pct_s, (s.ratio > 0.95e0) IS TRUE AS isolate95_s,
       (s.ratio >= 0.9e0) IS TRUE AS isolate90_s, s.list_text AS list_s,
       s1.taxon AS main_taxon_s1, s1.pct AS main_pct_s1, (s1.ratio > 0.95e0) IS TRUE AS isolate95_s1,
       (s1.ratio >= 0.9e0) IS TRUE AS isolate90_s1, s1.list_text AS list_s1,
       marker.list_text AS list_16s, c.contamination_pct, c.total_reads, c.status AS contamination_status,
       coalesce(myco.verdict, 'MISSING_REPORT') AS myco_status, coalesce(s16.verdict, 'MISSING_REPORT') AS s16_status
FROM ${contamination_of_reports} c
LEFT JOIN ranks g1 ON g1.sample_id = c.sample_id AND g1.rank_code = 'G1'
LEFT JOIN ranks s ON s.sample_id = c.sample_id AND s.rank_code = 'S' AND s.db = 'myco'
LEFT JOIN ranks s1 ON s1.sample_id = c.sample_id AND s1.rank_code = 'S1'
LEFT JOIN ranks marker ON marker.sample_id = c.sample_id AND marker.db = '16S'
LEFT JOIN verdicts myco ON myco.sample_id = c.sample_id AND myco.db = 'myco'
LEFT JOIN verdicts s16 ON s16.sample_id = c.sample_id AND s16.db = '16S'
