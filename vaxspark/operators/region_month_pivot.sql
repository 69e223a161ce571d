SELECT regiao,
       count(*) FILTER (WHERE mes = 1) AS mes_1, count(*) FILTER (WHERE mes = 2) AS mes_2, count(*) FILTER (WHERE mes = 3) AS mes_3,
       count(*) FILTER (WHERE mes = 4) AS mes_4, count(*) FILTER (WHERE mes = 5) AS mes_5, count(*) FILTER (WHERE mes = 6) AS mes_6,
       count(*) FILTER (WHERE mes = 7) AS mes_7, count(*) FILTER (WHERE mes = 8) AS mes_8, count(*) FILTER (WHERE mes = 9) AS mes_9,
       count(*) FILTER (WHERE mes = 10) AS mes_10, count(*) FILTER (WHERE mes = 11) AS mes_11, count(*) FILTER (WHERE mes = 12) AS mes_12
FROM prepared WHERE regiao IS NOT NULL AND mes IS NOT NULL GROUP BY regiao
