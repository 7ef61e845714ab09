-- The distinct raw rows trimmed of white space, each with its untrimmed form and its copies.
SELECT raw, copies,
       nullif(regexp_replace(COLUMNS(* EXCLUDE (raw, copies)),
                             '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '') AS "\0"
FROM (SELECT raw, count(*) AS copies, raw.* FROM {{ cleaning.raw_rows }} AS raw GROUP BY ALL)
