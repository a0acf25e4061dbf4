SELECT
    slice, member, year,
    count(*) AS disciplines,
    count(*) FILTER (wp_status = 'AC') AS approved,
    count(wp_description) AS annotated,
    approved / disciplines AS approved_ratio,
    annotated / disciplines AS annotated_ratio
FROM dim_disciplines JOIN discipline_memberships USING (wp_id)
GROUP BY slice, member, year
