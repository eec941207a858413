WITH results AS (
    SELECT report_id, sample_id, kind, written_at, last(member.value ORDER BY member.id) AS results
    FROM (SELECT DISTINCT * FROM quality_reports WHERE kind = 'completeness'),
         json_each(if(json_valid(content), content, '{}')) member
    WHERE member.key = 'results'
    GROUP BY ALL
    HAVING json_type(results) = 'OBJECT'
), members AS (
    SELECT report_id, member.key, last(member.value ORDER BY member.id) ->> '$' AS text
    FROM results, json_each(results.results) member
    GROUP BY ALL
), numbers AS (
    SELECT report_id,
           map(list(key), list(if(regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
                                  try_cast(text AS DOUBLE), NULL))) AS pct,
           map(list(key), list(if(regexp_full_match(text, '-?(0|[1-9]\d*)'), try_cast(text AS BIGINT), NULL))) AS genes
    FROM members
    GROUP BY ALL
)
SELECT report_id, sample_id, kind, written_at,
       pct['Complete percentage'] AS complete_pct, genes['Complete BUSCOs'] AS complete_count,
       pct['Single copy percentage'] AS single_copy_pct, genes['Single copy BUSCOs'] AS single_copy_count,
       pct['Multi copy percentage'] AS multi_copy_pct, genes['Multi copy BUSCOs'] AS multi_copy_count,
       pct['Fragmented percentage'] AS fragmented_pct, genes['Fragmented BUSCOs'] AS fragmented_count,
       pct['Missing percentage'] AS missing_pct, genes['Missing BUSCOs'] AS missing_count
FROM results LEFT JOIN numbers USING (report_id)
