-- uses: all_findings, report_names
WITH last_checks AS (
    FROM shelf_checks
    WHERE seen_format IS NOT NULL OR fits_shelf IS NOT NULL OR fits_modifier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY copy_id
                               ORDER BY checked_at DESC NULLS LAST, check_id DESC) = 1
), checked AS (
    SELECT copy_id,
           fits_shelf IS FALSE OR fits_modifier IS FALSE OR seen_format IS NOT NULL AND NOT EXISTS (
               FROM call_number shelf JOIN record_attr_flat indexed ON indexed.id = shelf.record
               WHERE shelf.id = item.call_number AND attr = 'icon_format'
                 AND lower(value) = lower(seen_format)) AS faulty
    FROM last_checks JOIN item_copy item ON item.id = copy_id
    WHERE NOT item.deleted
), hits AS (
    SELECT report_name, copy_id, suppressed FROM all_findings
    UNION ALL
    SELECT 'all', copy_id, bool_and(suppressed) FROM all_findings GROUP BY copy_id
), counts AS (
    SELECT report_name,
           (SELECT count(*) FROM checked) AS checked_copies,
           (SELECT count(*) FROM checked WHERE faulty) AS faulty_copies,
           count(copy_id) AS flagged, count(*) FILTER (faulty) AS flagged_faulty,
           count(*) FILTER (suppressed) AS dismissed,
           count(*) FILTER (suppressed AND faulty) AS dismissed_faulty
    FROM (FROM report_names UNION ALL SELECT 'all')
    LEFT JOIN (FROM hits JOIN checked USING (copy_id)) USING (report_name)
    GROUP BY report_name
)
SELECT *, flagged_faulty / nullif(flagged, 0) AS precision,
       flagged_faulty / nullif(faulty_copies, 0) AS recall
FROM counts
