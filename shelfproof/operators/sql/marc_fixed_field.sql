SELECT id AS bib_id FROM record_entry WHERE marc LIKE '%<leader>______i%'
