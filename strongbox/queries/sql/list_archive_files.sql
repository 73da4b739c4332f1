SELECT DISTINCT path, size_bytes FROM archive_files
WHERE starts_with(path, 'closed-tenants-2025/chapters/') AND ends_with(path, '.dump')
