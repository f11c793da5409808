-- Fetches, distinct URLs and missing bodies per calendar day of fetched_at and status.
SELECT CAST(fetched_at AS DATE) AS day, status, count(*) AS n_fetches,
       count(DISTINCT url) AS n_urls, count(*) FILTER (WHERE html IS NULL) AS n_null_html
FROM web_pages GROUP BY 1, 2
