-- Lines with their 600-second slice from the earliest line time.
WITH timed AS (
    SELECT file_name, line_no, line,
           epoch_us(coalesce(
               try_strptime(regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
               try_strptime(regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y/%m/%d %H:%M:%S'))) AS us
    FROM cdr_lines
)
SELECT file_name, line_no, line,
       CAST(floor((us - (SELECT min(us) FROM timed)) / 600000000) AS BIGINT) AS slice
FROM timed
