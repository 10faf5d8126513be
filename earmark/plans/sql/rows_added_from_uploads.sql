SELECT * FROM {{table_built_from_uploads}} ANTI JOIN feedback USING (id)
