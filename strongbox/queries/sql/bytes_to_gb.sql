SELECT size_bytes, (((((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((size_bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((size_bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END))::DOUBLE / 100.0) AS gb FROM (SELECT DISTINCT size_bytes FROM archive_files)
