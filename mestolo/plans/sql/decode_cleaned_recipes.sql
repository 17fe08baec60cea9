-- Cleaned topic messages decoded with the fixed schema.
WITH msgs AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
    FROM cleaned_messages WHERE value IS NOT NULL
), parsed AS (
    SELECT "partition", "offset",
           CASE WHEN coalesce(TRY(json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'), false)
                THEN TRY(from_json(decode(value), '{"Link":"VARCHAR","Steps":"VARCHAR","Nome":"VARCHAR","Ingredienti":[{"Nome":"VARCHAR","Peso":"VARCHAR","Note":"VARCHAR"}]}')) END AS j
    FROM msgs
)
SELECT "partition", "offset", j.Link AS Link, j.Steps AS Steps, j.Nome AS Nome, j.Ingredienti AS Ingredienti
FROM parsed
