SELECT basis, total, approved, approved / nullif(total, 0) AS ratio FROM intake_counts
