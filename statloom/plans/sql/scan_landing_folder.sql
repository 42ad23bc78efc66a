SELECT doc_id, dataset, length(body) AS n_chars, strlen(body) AS n_bytes, sha256(body) AS checksum
FROM landed_documents
WHERE body <> ''
