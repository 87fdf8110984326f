-- All scored payments ranked as one part.
WITH scores AS (SELECT 'all' AS part, * FROM scored_payments)
SELECT * FROM ({{ranked_scores}})
