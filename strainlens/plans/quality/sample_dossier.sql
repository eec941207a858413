SELECT sample_id, q.sample_id IS NOT NULL AS has_classification, c.sample_id IS NOT NULL AS has_completeness,
       a.sample_id IS NOT NULL AS has_assembly, label, total_reads, contamination_pct, main_taxon_s, isolate90_s,
       complete_pct, multi_copy_pct, n_contigs, n50, genome_fraction_pct
FROM ${sample_qc_wide} q
FULL JOIN ${completeness_qc_job} c USING (sample_id)
FULL JOIN ${paired_assembly_figures} a USING (sample_id)
LEFT JOIN ${current_labels} USING (sample_id)
