SELECT uf, count(*) AS rows_loaded,
       count(*) FILTER (WHERE dt_vacina >= '2025-05-01' AND dt_vacina <= '2026-05-31'
                AND (contains(upper(ds_vacina), 'INFLUENZA') OR contains(upper(ds_vacina), 'GRIPE'))) AS rows_kept,
       count(*) FILTER (WHERE dt_vacina >= '2025-05-01' AND dt_vacina <= '2026-05-31'
                AND (contains(upper(ds_vacina), 'INFLUENZA') OR contains(upper(ds_vacina), 'GRIPE'))) > 0 AS has_rows
FROM dose_records GROUP BY uf
