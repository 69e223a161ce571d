SELECT CASE co_raca_cor_paciente
           WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Amarela'
           WHEN '4' THEN 'Parda' WHEN '5' THEN 'Indígena' ELSE 'Sem informação' END AS raca_desc,
       count(*) AS total_doses
FROM prepared GROUP BY ALL
ORDER BY total_doses DESC, raca_desc
