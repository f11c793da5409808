-- Per HTTP status: fetches, distinct URLs, missing bodies, URLs whose stored page has it.
WITH stored AS (
  SELECT status FROM (
    SELECT status, row_number() OVER (PARTITION BY url ORDER BY page_id DESC) AS rn
    FROM web_pages) WHERE rn = 1)
SELECT w.status, count(*) AS n_fetches, count(DISTINCT url) AS n_urls,
       count(*) FILTER (WHERE html IS NULL) AS n_null_html,
       coalesce((SELECT count(*) FROM stored s WHERE s.status = w.status), 0) AS n_stored
FROM web_pages w GROUP BY w.status
