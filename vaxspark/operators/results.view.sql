-- The results table: crosstab rows of both run years stacked, with the month label.
SELECT sg_uf_paciente, ano_vacina, mes, total_doses, internacoes, obitos,
       CASE WHEN ano_vacina IS NOT NULL AND mes IS NOT NULL
            THEN lpad(CAST(ano_vacina AS VARCHAR), 4, '0') || '-' || lpad(CAST(mes AS VARCHAR), 2, '0') END AS mes_ano
FROM crosstab
