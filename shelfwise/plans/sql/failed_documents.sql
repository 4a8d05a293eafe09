SELECT doc_type, document_number, COUNT(*) AS attempts,
       arg_max(status, (attempted_at, attempt_id)) AS last_status, MAX(attempted_at) AS last_attempt_at
FROM delivery_log
GROUP BY doc_type, document_number
HAVING NOT bool_or(COALESCE(status BETWEEN 200 AND 299, false))
