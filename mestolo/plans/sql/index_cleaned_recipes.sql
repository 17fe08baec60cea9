-- The index after merging every cleaned message: old documents plus new ones.
WITH msgs AS (
    SELECT DISTINCT ON ("partition", "offset") topic, "partition", "offset", "timestamp", value
    FROM cleaned_messages WHERE value IS NOT NULL
), docs AS (
    SELECT topic || '+' || "partition" || '+' || "offset" AS doc_id, "partition", "offset", "timestamp",
           TRY(from_json(decode(value), '{"Link":"VARCHAR","Steps":"VARCHAR","Nome":"VARCHAR","Ingredienti":[{"Nome":"VARCHAR","Peso":"VARCHAR","Note":"VARCHAR"}]}')) AS j
    FROM msgs
    WHERE coalesce(TRY(json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'), false)
)
SELECT doc_id, Link, Steps, Nome, Ingredienti FROM recipe_index
UNION ALL
SELECT doc_id, j.Link, j.Steps, j.Nome, j.Ingredienti FROM docs
WHERE doc_id NOT IN (SELECT doc_id FROM recipe_index)
