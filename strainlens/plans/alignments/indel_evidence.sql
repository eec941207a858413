SELECT sample_id, contig, (genome_pos - 1)::INT AS pos,
       upper(g.bases[genome_pos - 1:genome_pos - 1 + on_genome]) AS ref,
       upper(g.bases[genome_pos - 1] || o.bases[read_pos:read_pos + on_read - 1]) AS alt,
       count(*) AS support, count(*) FILTER (flag & 16 != 0) AS reverse_support
FROM ${counted_operations} o JOIN genomes g USING (contig)
WHERE op IN ('I', 'D') AND previous_op IN ('M', '=', 'X')
GROUP BY ALL
