-- The metric cells of the assembly tables that are plain numbers, one per row.
SELECT *, cell::DOUBLE AS number
FROM ${assembly_qc_job} UNPIVOT (cell FOR metric IN (COLUMNS(* EXCLUDE (sample_id, kind, species))))
WHERE regexp_full_match(cell, '[0-9]+(\.[0-9]+)?')
