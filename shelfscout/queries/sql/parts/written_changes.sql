SELECT change_id AS id, * FROM valid_changes WHERE op <> 'delete'
