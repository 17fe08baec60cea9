-- The first 1,000 cleaned topic messages by (offset, partition), decoded.
WITH msgs AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
    FROM cleaned_messages
), first AS (
    SELECT * FROM msgs ORDER BY "offset", "partition" LIMIT 1000
), parsed AS (
    SELECT "partition", "offset",
           CASE WHEN value IS NOT NULL AND coalesce(TRY(json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'), false)
                THEN TRY(from_json(decode(value), '{"Link":"VARCHAR","Steps":"VARCHAR","Nome":"VARCHAR","Ingredienti":[{"Nome":"VARCHAR","Peso":"VARCHAR","Note":"VARCHAR"}]}')) END AS j
    FROM first
)
SELECT "partition", "offset", j.Link AS Link, j.Steps AS Steps, j.Nome AS Nome, j.Ingredienti AS Ingredienti
FROM parsed
