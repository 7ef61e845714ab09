-- Each document's words: runs of anything but ASCII white space, with A to Z in lower case.
SELECT doc_id, coalesce(text, '') AS content,
       regexp_extract_all(translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^\x20\x09-\x0D]+') AS words
FROM documents
