WITH labels AS ${current_labels},
spellings AS (
    SELECT name, translate(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_') AS spelling
    FROM (SELECT label AS name FROM labels UNION SELECT species FROM species_refs)
), suggestions AS (
    SELECT written.name AS label, min(meant.name) AS suggestion
    FROM spellings written JOIN spellings meant USING (spelling)
    WHERE meant.name IN (SELECT species FROM species_refs)
    GROUP BY ALL
)
SELECT sample_id, list_name, label,
       CASE WHEN label IS NULL THEN 'NO_LABEL' WHEN suggestion IS NOT NULL THEN 'MISSPELT' ELSE 'NO_REFERENCE' END
           AS reason,
       suggestion
FROM labels LEFT JOIN suggestions USING (label) ANTI JOIN species_refs ON species = label
