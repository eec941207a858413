SELECT *, (length(bases) = length(quals) AND regexp_full_match(bases, '[A-Za-z]*')
           AND regexp_full_match(quals, '[!-~]*')) IS TRUE AS valid
FROM (
    SELECT pair_id, sample_id, unnest([1, 2]) AS mate, unnest([bases1, bases2]) AS bases,
           unnest([quals1, quals2]) AS quals
    FROM read_pairs
)
