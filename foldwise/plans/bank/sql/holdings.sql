SELECT DISTINCT ncodpers, fecha_dato, fecha_alta, catalogue, [name FOR name, place IN catalogue IF flags[place] = 1] AS held
FROM (
    SELECT *, list_value(*COLUMNS('_ult1$')) AS flags, json_keys(to_json(struct_pack(*COLUMNS('_ult1$')))) AS catalogue
    FROM bank_snapshots
)
