SELECT
    week_start, slice, member, year,
    count(*) AS disciplines,
    count(*) FILTER (status = 'AC') AS approved,
    count(*) FILTER (described) AS annotated,
    approved / disciplines AS approved_ratio,
    annotated / disciplines AS annotated_ratio
FROM disciplines_week_by_week JOIN discipline_memberships USING (wp_id)
GROUP BY week_start, slice, member, year
