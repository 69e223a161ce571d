SELECT co_municipio_paciente, sg_uf_paciente, count(*) AS total_doses FROM prepared
WHERE co_municipio_paciente IS NOT NULL AND sg_uf_paciente IS NOT NULL GROUP BY ALL
ORDER BY total_doses, co_municipio_paciente, sg_uf_paciente
LIMIT 20
