WITH RECURSIVE down AS (
    SELECT tax_id, [tax_id] AS ancestors, if(rank_code = 'G', tax_id, NULL) AS genus_id,
           if(rank_code = 'S', tax_id, NULL) AS species_id
    FROM taxa
    WHERE parent_id = tax_id
    UNION ALL
    SELECT t.tax_id, list_append(ancestors, t.tax_id), if(rank_code = 'G', t.tax_id, genus_id),
           if(rank_code = 'S', t.tax_id, species_id)
    FROM down JOIN taxa t ON t.parent_id = down.tax_id AND t.parent_id != t.tax_id
)
SELECT tax_id, (len(ancestors) - 1)::INT AS depth, ancestors, genus_id, species_id, descendants
FROM down
JOIN (SELECT tax_id, count(*) - 1 AS descendants FROM (SELECT unnest(ancestors) AS tax_id FROM down) GROUP BY ALL)
    USING (tax_id)
