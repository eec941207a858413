WITH shares AS (
    SELECT *, sum(reads) OVER (PARTITION BY sample_id) AS all_reads, reads / all_reads AS share,
           row_number() OVER (PARTITION BY sample_id ORDER BY reads DESC, place) AS standing
    FROM ${taxon_shares}
    WHERE db = 'myco' AND rank_code = 'S'
)
SELECT sample_id, count(*) FILTER (20 * reads >= all_reads) AS major_taxa,
       max(taxon) FILTER (standing = 1) AS first_taxon, max(share) FILTER (standing = 1) AS first_share,
       max(taxon) FILTER (standing = 2) AS second_taxon, max(share) FILTER (standing = 2) AS second_share,
       -sum(share * ln(share)) AS shannon
FROM shares
GROUP BY ALL
HAVING major_taxa >= 2
