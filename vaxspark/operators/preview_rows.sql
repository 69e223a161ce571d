SELECT * FROM dose_records ORDER BY co_documento LIMIT 20
