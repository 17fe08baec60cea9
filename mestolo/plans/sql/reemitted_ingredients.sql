-- Ingredient names the ingredient topic carries at two or more offsets.
WITH msgs AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
    FROM ingredient_messages WHERE value IS NOT NULL
)
SELECT decode(value) AS ingredient, count(*)::BIGINT AS emissions,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM msgs GROUP BY decode(value) HAVING count(*) >= 2
