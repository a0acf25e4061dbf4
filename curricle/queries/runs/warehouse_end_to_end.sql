WITH figures(kpi, hits, total) AS (
    SELECT 'approved_plans', approved, total FROM kpi_approved_plans WHERE basis = 'current'
    UNION ALL
    SELECT 'incorrect_credits', incorrect, total FROM kpi_incorrect_credits WHERE basis = 'current'
    UNION ALL
    SELECT 'annotated_disciplines', arg_max(annotated, day), arg_max(disciplines, day) FROM kpi_annotation_trend
    UNION ALL
    SELECT 'approved_disciplines', arg_max(approved, day), arg_max(disciplines, day) FROM kpi_approval_trend
)
SELECT kpi, coalesce(hits, 0) AS hits, coalesce(total, 0) AS total, hits / nullif(total, 0) AS ratio
FROM figures
