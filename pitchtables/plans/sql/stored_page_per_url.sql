-- One row per URL: its highest page_id fetch and the number of fetches.
SELECT url, page_id, fetched_at, status, html IS NOT NULL AS has_html,
       CAST(length(html) AS BIGINT) AS html_chars, n_fetches
FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY page_id DESC) AS rn,
         count(*) OVER (PARTITION BY url) AS n_fetches
  FROM web_pages)
WHERE rn = 1
