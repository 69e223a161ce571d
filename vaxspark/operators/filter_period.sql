SELECT * FROM dose_records WHERE dt_vacina >= '2025-05-01' AND dt_vacina <= '2026-05-31'
