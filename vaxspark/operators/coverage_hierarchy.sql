SELECT 'pais' AS nivel, NULL AS regiao, NULL AS sg_uf_paciente, NULL AS co_municipio_paciente, faixa_etaria, count(*) AS total_doses
FROM prepared GROUP BY ALL
UNION ALL
SELECT 'regiao', regiao, NULL, NULL, faixa_etaria, count(*) FROM prepared GROUP BY ALL
UNION ALL
SELECT 'estado', regiao, sg_uf_paciente, NULL, faixa_etaria, count(*) FROM prepared GROUP BY ALL
UNION ALL
SELECT 'municipio', regiao, sg_uf_paciente, co_municipio_paciente, faixa_etaria, count(*) FROM prepared GROUP BY ALL
