SELECT file_path, width, height, pixels, split_part(file_path, '/', 1) AS split_name,
       CASE WHEN len(string_split(file_path, '/')) = 3 THEN split_part(file_path, '/', 2) END AS label,
       coalesce(width >= 2 AND height >= 2 AND len(pixels) = width::BIGINT * height AND list_count(pixels) = len(pixels), false) AS readable
FROM image_files
