SELECT
    fetch_id, position, id, edu_program_name, selection_year, disciplines_blocks,
    CASE WHEN json_type(disciplines_blocks) = 'ARRAY' THEN json_array_length(disciplines_blocks)::INTEGER END
        AS block_count
FROM registry_records SEMI JOIN listed_registry_ids USING (ap_isu_id)
