SELECT * FROM {{listed_datasets}} WHERE namespace IS NOT NULL AND name IS NOT NULL
