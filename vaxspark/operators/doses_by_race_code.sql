SELECT co_raca_cor_paciente,
       CASE co_raca_cor_paciente
           WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Amarela'
           WHEN '4' THEN 'Parda' WHEN '5' THEN 'Indígena' WHEN '99' THEN 'Sem info' ELSE 'Outros' END AS raca_desc,
       count(*) AS total_doses
FROM prepared GROUP BY ALL
