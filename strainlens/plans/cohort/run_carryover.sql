WITH shares AS (
    SELECT *, split_part(sample_id, '_', 1) AS run_id
    FROM ${taxon_shares} JOIN ${rank_totals} USING (sample_id, db, rank_code)
    WHERE db = 'myco' AND rank_code = 'S'
)
SELECT trace.sample_id, taxon, trace.reads, count(*) AS donors,
       first(donor.sample_id ORDER BY donor.reads DESC, donor.sample_id) AS top_donor, max(donor.reads) AS donor_reads
FROM shares trace JOIN shares donor USING (run_id, taxon)
WHERE trace.place > 1 AND trace.reads >= 10 AND 100 * trace.reads < trace.rank_reads AND donor.place = 1
GROUP BY ALL
