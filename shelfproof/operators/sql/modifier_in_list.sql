SELECT id AS copy_id, circ_modifier, circ_modifier IN ('AudioBooks', 'CD') AS listed FROM item_copy
