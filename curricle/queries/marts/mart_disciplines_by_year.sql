SELECT
    ap_isu_id::VARCHAR AS ap_isu_id, taught.title AS op_title, discipline_code, detail.title AS disc_title,
    description, structural_unit ->> 'title' AS su_title,
    prerequisites, discipline_sections, bibliographic_reference, outcomes, certification_evaluation_tools,
    coalesce(state_name, 'в работе') AS state_name
FROM load_disciplines_by_year AS taught
JOIN load_discipline_details AS detail ON detail.id = wp_id
LEFT JOIN discipline_states ON code = expertise_status
