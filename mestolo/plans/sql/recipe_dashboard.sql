-- The four dashboard panels over the final index.
WITH msgs AS (
    SELECT DISTINCT ON ("partition", "offset") topic, "partition", "offset", "timestamp", value
    FROM cleaned_messages WHERE value IS NOT NULL
), docs AS (
    SELECT topic || '+' || "partition" || '+' || "offset" AS doc_id, "partition", "offset", "timestamp",
           TRY(from_json(decode(value), '{"Link":"VARCHAR","Steps":"VARCHAR","Nome":"VARCHAR","Ingredienti":[{"Nome":"VARCHAR","Peso":"VARCHAR","Note":"VARCHAR"}]}')) AS j
    FROM msgs
    WHERE coalesce(TRY(json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'), false)
)
, final AS (
    SELECT Nome, Ingredienti FROM recipe_index
    UNION ALL
    SELECT j.Nome, j.Ingredienti FROM docs WHERE doc_id NOT IN (SELECT doc_id FROM recipe_index)
), named AS (
    SELECT CASE WHEN length(Nome) <= 256 THEN Nome END AS nome_kw,
           coalesce(list_distinct(list_filter(list_transform(Ingredienti, lambda x: x.Nome),
                                              lambda n: n IS NOT NULL AND length(n) <= 256)), []) AS names
    FROM final
), counts AS (
    SELECT count(*) AS records, count(DISTINCT nome_kw) AS unique_names FROM named
), freq AS (
    SELECT name, count(*) AS n FROM (SELECT unnest(names) AS name FROM named) GROUP BY name
), top AS (
    SELECT name, n, row_number() OVER (ORDER BY n DESC, name ASC) AS rank FROM freq QUALIFY rank <= 5
), other AS (
    SELECT count(*) AS n FROM named
    WHERE len(names) > 0 AND NOT EXISTS (SELECT 1 FROM top WHERE list_contains(named.names, top.name))
), anchored AS (
    SELECT * FROM named WHERE list_contains(names, 'Farina 00')
), afreq AS (
    SELECT name, count(*) AS n FROM (SELECT unnest(names) AS name FROM anchored) GROUP BY name
), atop AS (
    SELECT name, n, row_number() OVER (ORDER BY n DESC, name ASC) AS rank FROM afreq QUALIFY rank <= 5
), aother AS (
    SELECT count(*) AS n FROM anchored
    WHERE len(names) > 0 AND NOT EXISTS (SELECT 1 FROM atop WHERE list_contains(anchored.names, atop.name))
)
SELECT 'records' AS panel, NULL::INT AS rank, NULL::VARCHAR AS label, false AS is_other, records::BIGINT AS value FROM counts
UNION ALL SELECT 'unique_names', NULL, NULL, false, unique_names::BIGINT FROM counts
UNION ALL SELECT 'name_gap', NULL, NULL, false, (unique_names - records)::BIGINT FROM counts
UNION ALL SELECT 'top', rank::INT, name, false, n::BIGINT FROM top
UNION ALL SELECT 'top', NULL, NULL, true, n::BIGINT FROM other WHERE n > 0
UNION ALL SELECT 'top_farina', rank::INT, name, false, n::BIGINT FROM atop
UNION ALL SELECT 'top_farina', NULL, NULL, true, n::BIGINT FROM aother WHERE n > 0
