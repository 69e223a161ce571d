-- Monthly doses per run year and state key, with that run year's admissions and deaths.
SELECT d.ano_execucao, d.sg_uf_paciente, d.ano_vacina, d.mes, d.total_doses,
       coalesce(a.n, 0) AS internacoes, coalesce(o.n, 0) AS obitos
FROM (
    SELECT CAST(ano AS INTEGER) AS ano_execucao, sg_uf_paciente, ano_vacina, mes, count(*) AS total_doses
    FROM prepared WHERE ano IN ('2025', '2026') GROUP BY ALL
) d
LEFT JOIN (
    SELECT ano_execucao, sg_uf_paciente, ano_vacina, mes, count(*) AS n
    FROM admissions_dated WHERE ano_execucao IN (2025, 2026) GROUP BY ALL
) a ON a.ano_execucao = d.ano_execucao AND a.sg_uf_paciente = d.sg_uf_paciente
   AND a.ano_vacina = d.ano_vacina AND a.mes = d.mes
LEFT JOIN (
    SELECT ano_execucao, sg_uf_paciente, ano_vacina, mes, count(*) AS n
    FROM deaths_dated WHERE ano_execucao IN (2025, 2026) GROUP BY ALL
) o ON o.ano_execucao = d.ano_execucao AND o.sg_uf_paciente = d.sg_uf_paciente
   AND o.ano_vacina = d.ano_vacina AND o.mes = d.mes
