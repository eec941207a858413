-- One row per occurrence of a k-mer in the bases of sequences, which the enclosing statement defines with k.
SELECT * EXCLUDE (word), least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS kmer
FROM (
    SELECT * EXCLUDE (bases),
           upper(unnest([bases[i:i + k - 1] FOR i IN generate_series(1, length(bases) - k + 1)])) AS word
    FROM sequences
)
WHERE regexp_full_match(word, '[ACGT]+')
