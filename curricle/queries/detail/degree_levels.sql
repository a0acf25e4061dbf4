-- The degree levels and their years of study.
SELECT code, level_name, level_id::BIGINT AS level_id, training_period
FROM (
    VALUES
        ('master', 'магистратура', 1, '2'),
        ('bachelor', 'бакалавриат', 2, '4'),
        ('specialist', 'специалитет', 3, '5')
) AS levels(code, level_name, level_id, training_period)
