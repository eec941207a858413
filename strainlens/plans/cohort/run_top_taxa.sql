WITH species AS (
    SELECT split_part(sample_id, '_', 1) AS run_id, db, taxon, sum(clade_fragment)::BIGINT AS reads,
           count(DISTINCT sample_id) AS samples
    FROM ${chosen_report_lines}
    WHERE rank_code = 'S' AND clade_fragment > 0
    GROUP BY ALL
)
SELECT run_id, db, row_number() OVER (PARTITION BY run_id, db ORDER BY reads DESC, taxon)::INT AS place,
       taxon, reads, samples, reads / sum(reads) OVER (PARTITION BY run_id, db) AS share
FROM species
QUALIFY place <= 5
