SELECT * FROM (
    SELECT ds_vacina_grupo_atendimento, count(*) AS total_doses FROM prepared GROUP BY ALL
    ORDER BY total_doses DESC, ds_vacina_grupo_atendimento NULLS LAST
    LIMIT 10
)
ORDER BY total_doses, ds_vacina_grupo_atendimento NULLS LAST
