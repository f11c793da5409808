-- The highest page_id fetch of every URL, with its body.
SELECT url, page_id, fetched_at, status, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY page_id DESC) AS rn FROM web_pages)
WHERE rn = 1
