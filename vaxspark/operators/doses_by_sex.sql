SELECT tp_sexo_paciente, count(*) AS total_doses FROM prepared
WHERE tp_sexo_paciente IS NOT NULL GROUP BY ALL
