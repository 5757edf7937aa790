SELECT * FROM wells WHERE isfinite(COLUMNS(* EXCLUDE (well_id)))
