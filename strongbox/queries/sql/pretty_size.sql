SELECT size_bytes, (CASE WHEN (size_bytes) IS NULL THEN NULL WHEN (size_bytes) >= (1::BIGINT << 50) THEN (((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' PB' WHEN (size_bytes) >= (1::BIGINT << 40) THEN (((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' TB' WHEN (size_bytes) >= (1::BIGINT << 30) THEN (((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' GB' WHEN (size_bytes) >= (1::BIGINT << 20) THEN (((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' MB' WHEN (size_bytes) >= (1::BIGINT << 10) THEN (((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' KB' ELSE (size_bytes)::VARCHAR || ' B' END) AS size FROM (SELECT DISTINCT size_bytes FROM archive_files)
