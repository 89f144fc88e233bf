SELECT * FROM {{sources/records}}
