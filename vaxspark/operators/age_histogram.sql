SELECT nu_idade_paciente, count(*) AS Quantidade FROM prepared GROUP BY ALL ORDER BY nu_idade_paciente
