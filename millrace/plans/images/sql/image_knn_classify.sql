WITH nearest AS (
    SELECT t.file_path, t.label,
           min({'distance': list_distance(t.pixels::DOUBLE[], n.pixels::DOUBLE[]), 'path': n.file_path, 'vote': n.label}, 5) AS found
    FROM ${labelled_tiles} t, ${labelled_tiles} n
    WHERE t.split_name = 'test' AND n.split_name = 'train'
    GROUP BY ALL
)
SELECT file_path, label,
       list_min([{'against': -len([b FOR b IN found IF b.vote = a.vote]), 'vote': a.vote} FOR a IN found]).vote AS predicted_label,
       [tile.path FOR tile IN found] AS neighbours, found[1].distance AS nearest_distance
FROM nearest
