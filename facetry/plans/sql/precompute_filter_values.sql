SELECT * FROM {{pick_lists}}
