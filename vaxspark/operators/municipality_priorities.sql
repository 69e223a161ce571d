WITH events AS (
    SELECT co_municipio_paciente, 1 AS d, 0 AS i, 0 AS o FROM prepared
    UNION ALL
    SELECT MUNIC_RES, 0, 1, 0 FROM admission_stays
    WHERE (starts_with(DIAG_PRINC, 'J10') OR starts_with(DIAG_PRINC, 'J11')) AND regexp_full_match(DT_INTER, '\d{8}')
      AND try_strptime(DT_INTER, '%Y%m%d') BETWEEN DATE '2025-05-01' AND DATE '2026-05-31'
    UNION ALL
    SELECT CODMUNRES, 0, 0, 1 FROM death_records
    WHERE (starts_with(CAUSABAS, 'J10') OR starts_with(CAUSABAS, 'J11')) AND regexp_full_match(DTOBITO, '\d{8}')
      AND try_strptime(DTOBITO, '%d%m%Y') BETWEEN DATE '2025-05-01' AND DATE '2026-05-31'
),
places AS (
    SELECT co_municipio_paciente, sum(d)::BIGINT AS total_doses, sum(i)::BIGINT AS internacoes, sum(o)::BIGINT AS obitos
    FROM events WHERE co_municipio_paciente IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN max(total_doses) OVER () > 0 AND max(internacoes) OVER () > 0
               THEN (1 - total_doses / max(total_doses) OVER ()) * (internacoes / max(internacoes) OVER ())
               ELSE 0.0 END AS gap_score
FROM places
ORDER BY gap_score DESC, obitos DESC, co_municipio_paciente
