SELECT file_name, file_kind, count(f) AS accepted_lines,
       count(*) FILTER (f IS NULL AND NOT is_empty) AS malformed_lines,
       count(*) FILTER (is_empty) AS empty_lines
FROM (SELECT DISTINCT file_name, file_kind FROM csv_lines)
LEFT JOIN {{ plans.csv_records }} USING (file_name, file_kind)
GROUP BY ALL
