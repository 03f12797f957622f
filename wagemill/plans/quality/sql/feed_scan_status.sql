-- Walks each resource page by page.
WITH RECURSIVE newest AS ${newest_pages},
walk AS (
    SELECT DISTINCT fiscal_year, resource_id, 0::BIGINT AS page_skip FROM feed_pages
    UNION ALL
    SELECT fiscal_year, resource_id, page_skip + 1000
    FROM walk JOIN newest USING (fiscal_year, resource_id, page_skip)
    WHERE record_count = 1000
), scans AS (
    SELECT fiscal_year, resource_id, count(page_id) AS pages_read,
        coalesce(sum(record_count), 0)::BIGINT AS records_read,
        max(page_skip) FILTER (page_id IS NULL) AS resume_skip
    FROM walk LEFT JOIN newest USING (fiscal_year, resource_id, page_skip)
    GROUP BY ALL
)
SELECT fiscal_year, resource_id, count(*) AS responses,
    count(*) FILTER (page_id NOT IN (SELECT page_id FROM ${sound_pages})) AS unsound,
    CASE WHEN resume_skip IS NULL THEN 'complete' ELSE 'failed' END AS status,
    pages_read, records_read, resume_skip
FROM feed_pages JOIN scans USING (fiscal_year, resource_id)
GROUP BY ALL
