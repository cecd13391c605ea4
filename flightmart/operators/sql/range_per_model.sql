-- Range of each aircraft model.
SELECT CASE WHEN json_valid(model) THEN json_extract_string(model, '$.en') END AS model, range FROM aircrafts_data
