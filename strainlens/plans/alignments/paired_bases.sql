-- Each A, C, G or T of a counted record that is paired with a genome position.
WITH letters AS (
    SELECT contig, generate_subscripts(split, 1) AS pos, upper(unnest(split)) AS ref_base
    FROM (SELECT contig, string_split(bases, '') AS split FROM genomes)
), seen AS (
    SELECT sample_id, contig, (genome_pos + i)::INT AS pos, upper(bases[read_pos + i]) AS base,
           ascii(quals[read_pos + i]) - 33 AS quality,
           if(flag & 16 = 0, read_pos + i, length(bases) + 1 - read_pos - i)::INT AS cycle
    FROM (SELECT *, unnest(range(size)) AS i FROM ${counted_operations} WHERE op IN ('M', '=', 'X'))
)
SELECT seen.*, ref_base FROM seen JOIN letters USING (contig, pos) WHERE base IN ('A', 'C', 'G', 'T')
