WITH fields AS ${line_fields}
SELECT fiscal_year, department, count(*) AS fact_count,
    sum(total_cash) AS total_cash, sum(total_benefits) AS total_benefits, sum(total_comp) AS total_comp
FROM ${cleaned_facts}
WHERE is_fact
GROUP BY ALL
