-- The index rebuilt from what the cleaned topic holds.
WITH msgs AS (
    SELECT DISTINCT ON ("partition", "offset") topic, "partition", "offset", "timestamp", value
    FROM cleaned_messages WHERE value IS NOT NULL
), docs AS (
    SELECT topic || '+' || "partition" || '+' || "offset" AS doc_id, "partition", "offset", "timestamp",
           TRY(from_json(decode(value), '{"Link":"VARCHAR","Steps":"VARCHAR","Nome":"VARCHAR","Ingredienti":[{"Nome":"VARCHAR","Peso":"VARCHAR","Note":"VARCHAR"}]}')) AS j
    FROM msgs
    WHERE coalesce(TRY(json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'), false)
)
SELECT doc_id, j.Link AS Link, j.Steps AS Steps, j.Nome AS Nome, j.Ingredienti AS Ingredienti FROM docs
