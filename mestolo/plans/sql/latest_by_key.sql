-- The value of the latest message per key; null keys are dropped.
WITH ranked AS (
    SELECT key, "offset", value,
           row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM recipe_messages WHERE key IS NOT NULL
)
SELECT key, "offset", value FROM ranked WHERE rn = 1
