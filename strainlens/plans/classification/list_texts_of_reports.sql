-- The enclosing statement defines reports and their usable lines.
WITH bodies AS (
    SELECT sample_id, db, rank_code,
           string_agg(taxon || ': ' || regexp_replace(printf('%.2f', pct), '0$', '') || '%', chr(10) ORDER BY place)
               AS body
    FROM ${taxon_shares_of_reports}
    WHERE pct != 0
    GROUP BY ALL
)
SELECT sample_id, db, rank_code,
       'Идентифицировано: ' || regexp_replace(printf('%.2f', identified_pct), '0$', '') || '% ридов (' || rank_reads
           || ').' || chr(10) || chr(10) || coalesce(body, '') AS list_text
FROM ${rank_totals_of_reports} LEFT JOIN bodies USING (sample_id, db, rank_code)
WHERE db != 'myco' OR rank_reads > 0
