-- One row per record and field of raw_pay, with its readings.
SELECT *
FROM raw_pay UNPIVOT INCLUDE NULLS (
    field FOR clean_name IN (COLUMNS(* EXCLUDE (src_row, fiscal_year, received_at)))
), ${field_readings}
