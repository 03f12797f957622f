-- Compares all names within a job. DuckDB's edit distance counts bytes, so it only narrows the search.
WITH close AS (
    SELECT a.id AS id_a, b.id AS id_b, a.name AS name_a, b.name AS name_b
    FROM employees a
    JOIN employees b USING (department_id, job_title_id)
    WHERE a.id < b.id AND a.name <> '' AND b.name <> ''
        AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 4
)
SELECT *, (name_a <> name_b)::INT AS edits
FROM close
WHERE list_bool_or(list_transform(
    range(greatest(length(name_a), length(name_b))),
    lambda same: left(name_a, same) = left(name_b, same) AND (
        substr(name_a, same + 2) IN (substr(name_b, same + 1), substr(name_b, same + 2))
        OR substr(name_a, same + 1) = substr(name_b, same + 2)
    )
))
