-- uses: audit_run
WITH folders AS (
    SELECT id AS system_id,
           IF(shortname NOT IN ('', '.', '..', 'index.html') AND strlen(shortname) <= 255
              AND NOT contains(shortname, '/') AND NOT contains(shortname, chr(0))
              AND NOT EXISTS (
                  SELECT 1 FROM org_unit other
                  WHERE other.parent_ou = 1 AND other.id <> own.id
                    AND own.shortname IN (other.shortname, other.id::VARCHAR)),
              shortname, id::VARCHAR) AS folder
    FROM org_unit own WHERE parent_ou = 1
), links AS (
    SELECT 'index.html' AS page, system_id, '/' || folder AS target, folder AS link_text
    FROM audit_run JOIN folders USING (system_id)
    UNION
    SELECT folder || '/index.html', system_id, report_name || '.html',
           replace(report_name, '_', ' ')
    FROM audit_run JOIN folders USING (system_id)
)
SELECT page, row_number() OVER (PARTITION BY page ORDER BY target, system_id) AS position,
       system_id, target, link_text
FROM links
