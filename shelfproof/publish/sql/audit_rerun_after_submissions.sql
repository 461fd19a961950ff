-- uses: audit_run, worklist_stream
SELECT report_name, copy_id, system_id,
       earlier.row_no AS row_no_before, later.row_no AS row_no_after,
       CASE WHEN later.row_no IS NULL THEN 'dismissed'
            WHEN earlier.row_no IS NULL THEN 'promoted' ELSE 'kept' END AS status
FROM audit_run earlier FULL JOIN worklist_stream later USING (report_name, copy_id, system_id)
