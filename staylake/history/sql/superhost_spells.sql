WITH ended AS (
    SELECT host_id, valid_from, (
               SELECT min(later.valid_from) FROM host_versions later
               WHERE later.host_id = host.host_id AND later.valid_from > host.valid_from
                 AND NOT later.is_superhost
           ) AS spell_end
    FROM host_versions host
    WHERE is_superhost
)
SELECT host_id, (row_number() OVER (PARTITION BY host_id ORDER BY min(valid_from)))::INT AS spell_no,
       min(valid_from) AS spell_start, spell_end, (spell_end - spell_start)::INT AS spell_days,
       count(*) AS versions
FROM ended
GROUP BY host_id, spell_end
