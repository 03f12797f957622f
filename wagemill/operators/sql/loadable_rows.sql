SELECT * FROM ${checked_rows} WHERE verdict = 'ok'
