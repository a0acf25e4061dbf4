SELECT unit_id, wp_id, count(DISTINCT document) AS documents FROM unit_documents GROUP BY ALL
