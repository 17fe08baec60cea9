-- The index after a reset: no rows, explicit columns.
SELECT doc_id, Link, Steps, Nome, Ingredienti FROM recipe_index WHERE false
