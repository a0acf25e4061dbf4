SELECT day, count(*) AS disciplines, count(*) FILTER (described) AS annotated, annotated / disciplines AS ratio
FROM disciplines_day_by_day
GROUP BY day
