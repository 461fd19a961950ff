SELECT * FROM item_copy
