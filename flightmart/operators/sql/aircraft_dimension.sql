-- Aircraft models with English model names.
SELECT aircraft_code,
       CASE WHEN json_valid(model) THEN json_extract_string(model, '$.en') END AS model,
       range
FROM aircrafts_data
