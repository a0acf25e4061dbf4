SELECT
    day,
    count(*) AS disciplines,
    count(*) FILTER (status = 'AC') AS approved,
    count(*) FILTER (status = 'AR') AS archived,
    count(*) FILTER (status = 'EX') AS in_review,
    count(*) FILTER (status = 'RE') AS rework,
    disciplines - approved - archived - in_review - rework AS in_progress,
    approved / disciplines AS ratio
FROM disciplines_day_by_day
GROUP BY day
