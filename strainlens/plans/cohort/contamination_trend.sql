WITH dated AS (
    SELECT sample_id, contamination_pct, make_timestamp(epoch_us(min(written_at)))::DATE AS day
    FROM report_lines
    SEMI JOIN ${chosen_reports} USING (sample_id, db, path)
    JOIN ${sample_contamination} USING (sample_id)
    WHERE db = 'human' AND status = 'OK'
    GROUP BY ALL
)
SELECT report_day, count(*) FILTER (day = report_day) AS samples,
       avg(contamination_pct) FILTER (day = report_day) AS mean_pct,
       count(*) AS samples_28d, avg(contamination_pct) AS mean_pct_28d
FROM (SELECT DISTINCT day AS report_day FROM dated) JOIN dated ON day BETWEEN report_day - 27 AND report_day
GROUP BY ALL
