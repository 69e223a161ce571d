SELECT faixa_etaria, count(*) AS total_doses FROM prepared GROUP BY faixa_etaria
ORDER BY list_position(['0-4', '5-11', '12-17', '18-29', '30-39', '40-49', '50-59', '60+'], faixa_etaria)
