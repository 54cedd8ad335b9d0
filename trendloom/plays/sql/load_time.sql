SELECT CAST(COLUMNS(* EXCLUDE (weekday)) AS VARCHAR), weekday <> 0 AS weekday FROM {{dim_time}}
