-- uses: named_log_files
SELECT file_path, prefix, status, logged_at,
       len(lines) >= 8 AND lines[2] ^@ 'URL: ' AND lines[3] ^@ 'METHOD: '
           AND lines[4] ^@ 'REQ_HEADERS: ' AND lines[5] ^@ 'RESP_HEADERS: '
           AND lines[6] ^@ 'STATUS: ' AND lines[7] = '' AS complete,
       CASE WHEN complete THEN lines[1] END AS note,
       CASE WHEN complete THEN lines[2][6:] END AS url,
       CASE WHEN complete THEN lines[3][9:] END AS method,
       CASE WHEN complete THEN left(array_to_string(lines[8:], chr(10)), 4000) END AS body
FROM named_log_files
