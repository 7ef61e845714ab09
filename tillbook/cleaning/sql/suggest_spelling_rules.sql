WITH unlisted AS (
    SELECT field_name, lower(trimmed) AS typed, sum(row_count)::BIGINT AS row_count
    FROM {{ cleaning.spellings }}
    WHERE field_name NOT IN ('customer_name', 'transaction_type')
      AND trimmed IS NOT NULL AND canonical IS NULL
    GROUP BY ALL
), pairs AS (
    -- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
    SELECT *, array_to_string(list_distinct(string_split(typed || spelling, '')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM unlisted JOIN spelling_rules USING (field_name)
), near AS (
    SELECT field_name, typed, canonical,
           levenshtein(translate(typed, alphabet, bytes), translate(spelling, alphabet, bytes)) AS edits
    FROM pairs
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY field_name, typed ORDER BY edits, spelling) = 1
)
SELECT field_name, typed AS spelling, row_count, canonical AS suggestion, edits::INT AS edit_distance
FROM unlisted LEFT JOIN near USING (field_name, typed)
