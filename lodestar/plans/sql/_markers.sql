-- uses: flat
positioned AS (SELECT * FROM flat WHERE pos IS NOT NULL),
mk AS (
  SELECT marker_id, chr,
         CASE WHEN (SELECT coalesce(bool_and(pos > 200000), true) FROM positioned)
              THEN pos / 1e6 ELSE pos END AS pos,
         marker_ord
  FROM positioned
)
