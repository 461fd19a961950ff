-- uses: copy_versions
SELECT * FROM copy_versions
QUALIFY row_number() OVER (PARTITION BY copy_id
                           ORDER BY edit_date DESC NULLS LAST, edit_id DESC NULLS LAST) = 1
