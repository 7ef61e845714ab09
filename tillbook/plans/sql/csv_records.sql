-- Every line after a header, with its fields as a list if it is one well-formed record of its kind.
WITH split AS (
    SELECT file_name, line_no, file_kind, regexp_replace(line_text, '\r$', '') AS line,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS parts
    FROM csv_lines WHERE line_no > 1
)
SELECT file_name, line_no, file_kind, line = '' AS is_empty,
       CASE WHEN array_to_string(parts, ',') = line
             AND len(parts) = CASE file_kind WHEN 'branches' THEN 4 WHEN 'customers' THEN 8
                                             WHEN 'transactions' THEN 14 ELSE 13 END
            THEN [nullif(if(part[1] = '"', replace(part[2:-2], '""', '"'), part), '')
                  FOR part IN parts] END AS f
FROM split
