WITH reach AS (
    SELECT aln_id, sum(on_genome) AS span, sum(size * is_leading_clip::INT) AS before,
           sum(size * is_trailing_clip::INT) AS after
    FROM ${cigar_operations}
    GROUP BY ALL
), templates AS (
    SELECT sample_id, read_name,
           list_sort(list(DISTINCT {'contig': contig, 'strand': flag & 16,
                                    'start': if(flag & 16 = 0, pos - before, pos + span - 1 + after)})) AS ends,
           sum(coalesce(list_sum([ascii(q) - 33 FOR q IN string_split(quals, '') IF ascii(q) >= 48]), 0)) AS score
    FROM ${sound_records} JOIN reach USING (aln_id)
    WHERE flag & 2304 = 0
    GROUP BY ALL
), copies AS (
    (SELECT sample_id, read_name FROM templates
     QUALIFY row_number() OVER (PARTITION BY sample_id, ends ORDER BY score DESC, read_name) > 1)
    UNION
    SELECT sample_id, read_name
    FROM templates SEMI JOIN (SELECT sample_id, [unnest(ends)] AS ends FROM templates WHERE len(ends) > 1)
        USING (sample_id, ends)
)
SELECT aln_id, sample_id, copies.read_name IS NOT NULL AND flag & 4 = 0 AS is_duplicate,
       flag - (flag & 1024) + if(is_duplicate, 1024, 0) AS new_flag
FROM alignments LEFT JOIN copies USING (sample_id, read_name)
