-- Influenza admission act rows with their folder year, folder state and admission month.
SELECT CAST(ano AS INTEGER) AS ano_execucao, uf AS sg_uf_paciente,
       CAST(year(dt) AS INTEGER) AS ano_vacina, CAST(month(dt) AS INTEGER) AS mes
FROM (
    SELECT ano, uf,
           CASE WHEN regexp_full_match(SP_DTINTER, '\d{8}') THEN try_strptime(SP_DTINTER, '%Y%m%d') END AS dt
    FROM admission_acts
    WHERE starts_with(SP_CIDPRI, 'J10') OR starts_with(SP_CIDPRI, 'J11')
)
WHERE dt IS NOT NULL
