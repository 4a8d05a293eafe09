-- requires: voucher_roles, document_rejects, resend_queue
-- Documents per export file by outcome; what is neither rejected nor waiting was delivered.
WITH f AS (SELECT DISTINCT source_file FROM voucher_rows),
h AS (SELECT source_file, COUNT(*) FILTER (role = 'header') AS documents, COUNT(*) FILTER (role = 'orphan') AS orphans FROM voucher_roles GROUP BY ALL),
j AS (SELECT source_file, COUNT(*) AS rejected FROM document_rejects WHERE reason <> 'orphan_line' GROUP BY ALL),
q AS (SELECT source_file, COUNT(*) FILTER (state = 'failed') AS failed, COUNT(*) FILTER (state = 'new') AS unsent FROM resend_queue GROUP BY ALL),
n AS (
  SELECT f.source_file, COALESCE(documents, 0) AS documents, COALESCE(orphans, 0) AS orphans, COALESCE(rejected, 0) AS rejected,
         COALESCE(failed, 0) AS failed, COALESCE(unsent, 0) AS unsent
  FROM f LEFT JOIN h USING (source_file) LEFT JOIN j USING (source_file) LEFT JOIN q USING (source_file)
)
SELECT source_file, documents, rejected, documents - rejected - failed - unsent AS delivered, failed, unsent, orphans,
       rejected = 0 AND failed = 0 AND unsent = 0 AND orphans = 0 AS complete
FROM n
