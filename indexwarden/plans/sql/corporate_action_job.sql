WITH files AS (
    FROM ({{action_file_list}}) WHERE file_date = DATE '2026-09-15'
), notices AS ({{action_notices}}), counts AS (
    SELECT DATE '2026-09-15' AS file_date,
           (SELECT count(*) FROM files) AS n_files,
           (SELECT count(*) FROM files WHERE strlen(content) * 0.000977 < 100) AS n_small_files,
           (SELECT count(*) FROM notices) AS n_notices,
           (SELECT count(*) FROM notices WHERE send_notice_today = 'Yes') AS n_notices_due,
           (SELECT count(*) FROM ({{late_actions}})) AS n_late_actions
)
SELECT *, if(n_files = 0, 'ERROR', printf(
    'Last bd: 2026-09-15 | Late CAs:%s | ECA notice:%s',
    if(n_late_actions > 0, 'CHECK', 'clear'), if(n_notices_due > 0, 'CHECK', 'clear'))) AS status
FROM counts
