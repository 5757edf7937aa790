WITH cells AS (
    SELECT file_path, width, height, unnest(range(len(pixels))) AS i, unnest(pixels)::INT AS p FROM ${files} WHERE readable
), laplacians AS (
    SELECT file_path,
           coalesce(lag(p) OVER across, lead(p) OVER across) + coalesce(lead(p) OVER across, lag(p) OVER across)
           + coalesce(lag(p) OVER down, lead(p) OVER down) + coalesce(lead(p) OVER down, lag(p) OVER down) - 4 * p AS l
    FROM cells
    WINDOW across AS (PARTITION BY file_path, i // width ORDER BY i), down AS (PARTITION BY file_path, i % width ORDER BY i)
)
SELECT split_name, label, CASE WHEN readable THEN width END AS width, CASE WHEN readable THEN height END AS height,
       count(*) AS file_count, count(*) FILTER (sharpness < 50) AS blurry_count, avg(sharpness) AS mean_sharpness
FROM ${files}
LEFT JOIN (SELECT file_path, var_pop(l) AS sharpness FROM laplacians GROUP BY file_path) USING (file_path)
GROUP BY 1, 2, 3, 4
