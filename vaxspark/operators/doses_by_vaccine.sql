SELECT ds_vacina, count(*) AS total_doses FROM prepared GROUP BY ALL ORDER BY total_doses DESC, ds_vacina
