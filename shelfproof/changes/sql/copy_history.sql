-- uses: copy_versions
WITH dated AS (
    SELECT *, (call_number, circ_lib, location, circ_modifier, deleted) AS state
    FROM copy_versions
    WHERE edit_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY copy_id, edit_date ORDER BY edit_id DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM dated
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY copy_id ORDER BY edit_date)
)
SELECT copy_id, row_number() OVER timeline AS period_no,
       call_number, circ_lib, location, circ_modifier, deleted,
       edit_date AS valid_from, lead(edit_date) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY copy_id ORDER BY edit_date)
