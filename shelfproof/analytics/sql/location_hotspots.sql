-- uses: open_findings, unit_systems
WITH shelves AS (
    SELECT system_id, location, place.name AS location_name, count(*) AS live_copies,
           count(*) FILTER (item.id IN (SELECT copy_id FROM open_findings)) AS flagged_copies
    FROM item_copy item
    JOIN unit_systems USING (circ_lib)
    JOIN copy_location place ON place.id = location
    WHERE NOT deleted
    GROUP BY ALL
), commonest AS (
    SELECT system_id, location, report_name AS top_report
    FROM open_findings
    WHERE NOT deleted
    GROUP BY system_id, location, report_name
    QUALIFY row_number() OVER (PARTITION BY system_id, location
                               ORDER BY count(*) DESC, report_name) = 1
)
SELECT system_id,
       row_number() OVER (PARTITION BY system_id
                          ORDER BY flagged_copies DESC, location) AS position,
       location AS location_id, location_name, live_copies, flagged_copies, top_report
FROM shelves JOIN commonest USING (system_id, location)
QUALIFY position <= 5
