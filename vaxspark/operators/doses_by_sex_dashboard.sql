SELECT tp_sexo_paciente AS co_sexo, count(*) AS total_doses FROM prepared GROUP BY ALL
