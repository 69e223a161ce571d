-- Prepared doses lose their entry time, so the same filters are applied to the raw rows here.
WITH late AS (
    SELECT sg_uf_paciente, strftime(dt, '%Y-%m') AS mes_ano,
           CAST((year(dt_entrada_rnds) - year(dt)) * 12 + month(dt_entrada_rnds) - month(dt) AS INTEGER) AS atraso_meses,
           count(*) AS doses_novas
    FROM (
        SELECT *, try_cast(nullif(regexp_extract(dt_vacina, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?\s*$', 1), '') AS DATE) AS dt
        FROM dose_records
        WHERE dt_vacina >= '2025-05-01' AND dt_vacina <= '2026-05-31'
          AND (contains(upper(ds_vacina), 'INFLUENZA') OR contains(upper(ds_vacina), 'GRIPE'))
    )
    WHERE dt IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(sum(doses_novas) OVER w AS BIGINT) AS doses_acumuladas,
       100 * sum(doses_novas) OVER w / sum(doses_novas) OVER (PARTITION BY sg_uf_paciente, mes_ano) AS pct_registrado
FROM late
WINDOW w AS (PARTITION BY sg_uf_paciente, mes_ano ORDER BY atraso_meses)
