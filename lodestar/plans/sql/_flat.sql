flat_src AS (
  SELECT chr, chr_ord, generate_subscripts(markers, 1) AS i, unnest(markers) AS m
  FROM marker_map
),
flat AS (
  SELECT m.marker_id AS marker_id, chr,
         CASE WHEN isnan(m.pos) THEN NULL ELSE m.pos END AS pos,
         CAST(row_number() OVER (ORDER BY chr_ord, chr, i) - 1 AS BIGINT) AS marker_ord
  FROM flat_src
)
