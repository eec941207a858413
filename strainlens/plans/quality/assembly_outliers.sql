WITH centred AS (
    SELECT sample_id, metric, species, cell::DECIMAL(30, 8) AS exact, median(exact) OVER alike AS centre
    FROM ${assembly_numbers}
    WHERE kind = 'assembly' AND species IS NOT NULL AND metric IN ('total_length', 'gc_pct', 'n_contigs')
      AND regexp_full_match(cell, '[0-9]{1,15}(\.[0-9]{1,6})?')
    WINDOW alike AS (PARTITION BY species, metric)
    QUALIFY count(*) OVER alike >= 5
), scaled AS (
    SELECT *, median(abs(exact - centre)) OVER (PARTITION BY species, metric) AS spread FROM centred
)
SELECT sample_id, metric, species, exact::DOUBLE AS metric_value, centre::DOUBLE AS median_value,
       spread::DOUBLE AS mad, (exact - centre) / spread AS score
FROM scaled
WHERE spread > 0 AND abs(exact - centre) > 5 * spread
