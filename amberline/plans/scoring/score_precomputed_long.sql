WITH kri_values AS {accepted_kri_lines}
SELECT * EXCLUDE (red_count) FROM {pooled_scores_of_values}
