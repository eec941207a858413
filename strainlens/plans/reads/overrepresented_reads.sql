SELECT translate(bases, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sequence, count(*) AS reads,
       (sum(count(*)) OVER ())::BIGINT AS total_reads
FROM ${judged_mates}
WHERE bases != ''
GROUP BY sequence
QUALIFY 1000 * reads > total_reads
