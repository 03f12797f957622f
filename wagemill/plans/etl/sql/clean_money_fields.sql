WITH fields AS ${raw_pay_fields}
SELECT * EXCLUDE (fiscal_year, name, department, job_title, notes, extras) FROM ${cleaned_records}
