WITH orphans(kind, id) AS (
    SELECT 'plan_without_detail', plan_id
    FROM usable_plan_list_polls ANTI JOIN usable_plan_detail_polls USING (plan_id)
    UNION
    SELECT 'detail_without_plan', plan_id
    FROM usable_plan_detail_polls ANTI JOIN usable_plan_list_polls USING (plan_id)
    UNION
    SELECT 'discipline_without_unit', wp_id FROM listed_disciplines ANTI JOIN unit_documents USING (wp_id)
    UNION
    SELECT 'code_without_markup', discipline_code
    FROM listed_disciplines
    ANTI JOIN (
        SELECT TRY_CAST(regexp_extract(discipline_code, '^ *[+-]?\d+ *$') AS BIGINT) AS discipline_code
        FROM usable_markup_polls
    ) USING (discipline_code)
    UNION
    SELECT 'tool_without_discipline', id
    FROM paged_tools ANTI JOIN listed_disciplines USING (wp_id)
    WHERE wp_id IS NOT NULL
)
SELECT * FROM orphans WHERE id IS NOT NULL
