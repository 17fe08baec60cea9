-- Raw messages more than an hour behind the newest earlier timestamp of their partition.
WITH msgs AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp"
    FROM recipe_messages
), seen AS (
    SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
    FROM msgs
)
SELECT "partition", "offset", "timestamp",
       floor((epoch_us(seen_max) - epoch_us("timestamp")) / 1000000)::BIGINT AS lag_seconds
FROM seen
WHERE epoch_us(seen_max) - epoch_us("timestamp") > 3600::BIGINT * 1000000
