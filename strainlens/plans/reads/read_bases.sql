SELECT sample_id, mate, cycle::INT AS cycle, upper(bases[cycle]) AS base, ascii(quals[cycle]) - 33 AS quality
FROM (SELECT *, unnest(generate_series(1, length(bases))) AS cycle FROM ${judged_mates} WHERE valid)
