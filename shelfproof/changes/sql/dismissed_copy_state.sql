-- uses: submitted_dismissals, copy_history
SELECT submission_id, dismissal.copy_id, report_name, valid_from IS NOT NULL AS known,
       call_number, location, circ_modifier, deleted, valid_to AS changed_at
FROM submitted_dismissals dismissal
ASOF LEFT JOIN copy_history history
    ON history.copy_id = dismissal.copy_id AND dismissal.received_at >= history.valid_from
