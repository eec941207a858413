WITH split AS (
    SELECT DISTINCT report_id, sample_id, kind, written_at,
           [string_split(line, chr(9)) FOR line IN regexp_split_to_array(content, '\r?\n') IF line != ''] AS lines
    FROM quality_reports
    WHERE kind IN ('assembly', 'assembly_r2')
), mapped AS (
    SELECT *, map_from_entries(
        [(header, nullif(lines[2][list_position(lines[1], header)], '')) FOR header IN list_distinct(lines[1])]) AS cell
    FROM split
    WHERE len(lines) >= 2
)
SELECT report_id, sample_id, kind, written_at,
       cell['Reference mapped (%)'] AS reference_mapped_pct,
       cell['Reference properly paired (%)'] AS reference_properly_paired_pct,
       cell['# contigs'] AS n_contigs,
       cell['Largest contig'] AS largest_contig,
       cell['Reference length'] AS reference_length,
       cell['Total aligned length'] AS total_aligned_length,
       cell['Unaligned length'] AS unaligned_length,
       cell['Total length'] AS total_length,
       cell['Duplication ratio'] AS duplication_ratio,
       cell['GC (%)'] AS gc_pct,
       cell['Reference GC (%)'] AS reference_gc_pct,
       cell['Genome fraction (%)'] AS genome_fraction_pct,
       cell['N50'] AS n50,
       cell['NG50'] AS ng50,
       cell['N90'] AS n90,
       cell['NG90'] AS ng90,
       cell['auN'] AS aun,
       cell['auNG'] AS aung,
       cell['L50'] AS l50,
       cell['LG50'] AS lg50,
       cell['L90'] AS l90,
       cell['LG90'] AS lg90,
       cell['NA50'] AS na50,
       cell['NGA50'] AS nga50,
       cell['NA90'] AS na90,
       cell['NGA90'] AS nga90,
       cell['auNA'] AS auna,
       cell['auNGA'] AS aunga,
       cell['LA50'] AS la50,
       cell['LGA50'] AS lga50,
       cell['LA90'] AS la90,
       cell['LGA90'] AS lga90,
       cell['# misassemblies'] AS n_misassemblies,
       cell['# misassembled contigs'] AS n_misassembled_contigs,
       cell['Misassembled contigs length'] AS misassembled_contigs_length,
       cell['# structural variations'] AS n_structural_variations,
       cell['# N''s per 100 kbp'] AS n_ns_per_100_kbp,
       cell['# mismatches per 100 kbp'] AS n_mismatches_per_100_kbp,
       cell['# indels per 100 kbp'] AS n_indels_per_100_kbp,
       cell['Largest alignment'] AS largest_alignment
FROM mapped
