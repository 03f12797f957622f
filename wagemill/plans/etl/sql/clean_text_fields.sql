WITH fields AS ${raw_pay_fields}
SELECT src_row, name, department, job_title, notes FROM ${cleaned_records}
