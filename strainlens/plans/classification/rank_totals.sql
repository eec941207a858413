WITH reports AS ${chosen_reports}, lines AS ${chosen_report_lines}
SELECT * FROM ${rank_totals_of_reports}
