-- Recipe names shared by several cleaned recipes.
WITH msgs AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
    FROM cleaned_messages
), objs AS (
    SELECT "partition", "offset", "timestamp",
           TRY(from_json(decode(value), '{"Link":"VARCHAR","Steps":"VARCHAR","Nome":"VARCHAR","Ingredienti":[{"Nome":"VARCHAR","Peso":"VARCHAR","Note":"VARCHAR"}]}')) AS j
    FROM msgs
    WHERE value IS NOT NULL AND coalesce(TRY(json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'), false)
), recipes AS (
    SELECT "partition", "offset", j.Link AS Link, j.Steps AS Steps, j.Nome AS Nome, j.Ingredienti AS Ingredienti
    FROM objs
    WHERE j.Link IS NOT NULL AND j.Nome IS NOT NULL AND j.Ingredienti IS NOT NULL
), named AS (
    SELECT "partition", "offset",
           list_distinct(list_filter(list_transform(Ingredienti, lambda x: x.Nome),
                                     lambda n: n IS NOT NULL AND length(n) <= 256)) AS names
    FROM recipes
)
SELECT Nome, count(*)::BIGINT AS recipes, count(DISTINCT Link)::BIGINT AS links
FROM recipes GROUP BY Nome HAVING count(*) >= 2
