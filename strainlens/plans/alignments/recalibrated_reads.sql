WITH measured AS (
    SELECT sample_id, chr(reported_quality + 33) AS old,
           chr(33 + least(93, greatest(1, round(-10 * log10((sum(mismatches) + 1) / (sum(observations) + 2)))))::INT)
               AS new
    FROM ${base_recalibration_table}
    WHERE reported_quality >= 6
    GROUP BY ALL
), characters AS (
    SELECT aln_id, sample_id, generate_subscripts(split, 1) AS place, unnest(split) AS old
    FROM (SELECT *, string_split(quals, '') AS split FROM ${sound_records})
)
SELECT aln_id, sample_id, string_agg(coalesce(new, old), '' ORDER BY place) AS new_quals,
       (count(*) FILTER (new != old))::INT AS changed
FROM characters LEFT JOIN measured USING (sample_id, old)
GROUP BY ALL
