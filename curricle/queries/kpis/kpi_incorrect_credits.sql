SELECT basis, total, incorrect, incorrect / nullif(total, 0) AS ratio FROM intake_counts
