SELECT faixa_etaria, sg_uf_paciente, count(*) AS total_doses FROM prepared GROUP BY ALL
