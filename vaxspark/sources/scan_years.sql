SELECT * FROM dose_records WHERE ano = '2026'
