-- Each operation of each record, with where it starts in the read and on the genome.
WITH steps AS (
    SELECT aln_id, pos, generate_subscripts(parts, 1) AS step, unnest(parts) AS part
    FROM (SELECT *, regexp_extract_all(cigar, '[0-9]{1,9}[MIDNSHP=X]') AS parts FROM alignments)
), sized AS (
    SELECT *, part[-1] AS op, part[:-2]::BIGINT AS size,
           if(op IN ('M', 'I', 'S', '=', 'X'), size, 0) AS on_read,
           if(op IN ('M', 'D', 'N', '=', 'X'), size, 0) AS on_genome
    FROM steps
)
SELECT aln_id, op, size, on_read, on_genome, lag(op) OVER so_far AS previous_op,
       (1 + sum(on_read) OVER so_far - on_read)::BIGINT AS read_pos,
       (pos + sum(on_genome) OVER so_far - on_genome)::BIGINT AS genome_pos,
       bool_and(op IN ('S', 'H')) OVER so_far AS is_leading_clip,
       bool_and(op IN ('S', 'H')) OVER (PARTITION BY aln_id ORDER BY step DESC) AS is_trailing_clip
FROM sized
WINDOW so_far AS (PARTITION BY aln_id ORDER BY step)
