SELECT * FROM ${files} WHERE readable AND width = 12 AND height = 12 AND label IS NOT NULL
