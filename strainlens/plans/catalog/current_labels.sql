SELECT sample_id, list_name, species AS label
FROM sample_labels
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY sample_id)
