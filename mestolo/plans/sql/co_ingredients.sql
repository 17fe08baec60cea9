-- Top five ingredients plus Other among recipes that use Farina 00.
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
, anchored AS (
    SELECT * FROM named WHERE list_contains(names, 'Farina 00')
), freq AS (
    SELECT name AS ingredient, count(*) AS recipes FROM (SELECT unnest(names) AS name FROM anchored) GROUP BY name
), top AS (
    SELECT ingredient, recipes, row_number() OVER (ORDER BY recipes DESC, ingredient ASC) AS rank
    FROM freq QUALIFY rank <= 5
), other AS (
    SELECT count(*) AS recipes FROM anchored
    WHERE len(names) > 0 AND NOT EXISTS (SELECT 1 FROM top WHERE list_contains(anchored.names, top.ingredient))
)
SELECT rank::INT AS rank, ingredient, false AS is_other, recipes::BIGINT AS recipes FROM top
UNION ALL
SELECT NULL::INT, NULL::VARCHAR, true, recipes::BIGINT FROM other WHERE recipes > 0
