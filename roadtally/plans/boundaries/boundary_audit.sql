-- uses: padded_features, shape_rings, commune_centroids
SELECT fid, 'no_code' AS problem FROM communes WHERE code IS NULL
UNION ALL
SELECT fid, 'short_code' FROM communes WHERE length(code) < 5
UNION ALL
SELECT fid, 'repeated_code'
FROM padded_features f
WHERE EXISTS (SELECT 1 FROM padded_features other WHERE other.com_insee = f.com_insee AND other.fid <> f.fid)
UNION ALL
SELECT fid, 'no_name' FROM communes WHERE coalesce(trim(nom, ' '), '') = ''
UNION ALL
SELECT fid,
       CASE WHEN geometry.type IS NULL OR geometry.coordinates IS NULL THEN 'no_geometry'
            WHEN geometry.type NOT IN ('Polygon', 'MultiPolygon') THEN 'other_type'
            WHEN fid NOT IN (SELECT fid FROM shape_rings) THEN 'bad_coordinates'
            WHEN fid IN (SELECT fid FROM shape_rings WHERE NOT closed) THEN 'bad_ring'
            ELSE 'no_area' END
FROM communes JOIN commune_centroids USING (fid)
WHERE NOT usable
