SELECT DISTINCT ds_vacina FROM dose_records
WHERE contains(upper(ds_vacina), 'INFLUENZA') OR contains(upper(ds_vacina), 'GRIPE')
ORDER BY ds_vacina
