-- Every manifest line with the stored page of its URL.
WITH stored AS (
  SELECT url, page_id, status, html IS NOT NULL AS has_html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY page_id DESC) AS rn
    FROM web_pages) WHERE rn = 1)
SELECT m.line_no, m.url, s.page_id, s.status, coalesce(s.has_html, false) AS has_html
FROM team_manifest m LEFT JOIN stored s ON s.url = m.url
