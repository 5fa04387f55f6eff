SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equals AS (PARTITION BY coalesce(text, ''))
