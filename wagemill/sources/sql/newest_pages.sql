SELECT *
FROM ${sound_pages}
QUALIFY page_id = max(page_id) OVER (PARTITION BY fiscal_year, resource_id, page_skip)
