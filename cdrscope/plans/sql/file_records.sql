-- Accepted, typed and placed records of the record-file lines.
WITH parsed AS (
    SELECT file_name, line_no, line, f, raw_cause,
           CASE WHEN len(f) <> 14 THEN 'field_count'
                WHEN NOT (regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
                      AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
                      AND regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL
                      AND regexp_full_match(f[11], '[+-]?[0-9]+') AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL)
                     THEN 'bad_number'
                WHEN coalesce(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y/%m/%d %H:%M:%S')) IS NULL
                  OR coalesce(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), try_strptime(f[2], '%Y/%m/%d %H:%M:%S')) IS NULL
                     THEN 'bad_timestamp'
           END AS reject_reason
    FROM (SELECT file_name, line_no, line,
                 list_transform(string_split(coalesce(line, ''), ','),
                                lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f,
                 string_split(coalesce(line, ''), ',')[14] AS raw_cause
          FROM cdr_lines)
),
file_records AS (
    SELECT CAST(coalesce(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y/%m/%d %H:%M:%S')) AS TIMESTAMP) AS last_update,
           CAST(coalesce(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), try_strptime(f[2], '%Y/%m/%d %H:%M:%S')) AS TIMESTAMP) AS start_time,
           f[3] AS session_id, f[4] AS state, f[5] AS phone, f[6] AS login,
           CAST(f[7] AS BIGINT) AS nas_port, f[8] AS bras,
           CAST(f[9] AS BIGINT) AS bytes_down, CAST(f[10] AS BIGINT) AS bytes_up,
           CAST(f[11] AS BIGINT) AS duration, f[12] AS user_ip, f[13] AS last_server,
           CASE WHEN length(raw_cause) = 0 THEN 'none' ELSE f[14] END AS termination_cause,
           file_name, line_no
    FROM parsed
    WHERE reject_reason IS NULL
),
enriched AS (
    SELECT *,
           bras || '/' || CAST(slot AS VARCHAR) AS dslam,
           (epoch_us(last_update) // 120000000 + 1) * 120000 AS time_millis
    FROM (SELECT *,
                 CASE WHEN coalesce(contains(session_id, 'atm'), false)
                      THEN (nas_port & 16777215) >> 16
                      ELSE (nas_port & 16777215) >> 12 END AS slot
          FROM file_records)
)
SELECT * EXCLUDE (time_millis, file_name, line_no, slot, dslam), slot, dslam, file_name, line_no
FROM enriched
