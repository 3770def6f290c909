SELECT doc_id, length(regexp_replace(text, '[^\p{L} ]', '', 'g')) / greatest(length(text), 1) AS score FROM documents
