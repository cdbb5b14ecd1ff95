-- uses: markers
WITH ids AS (SELECT DISTINCT marker_id FROM mk),
sc AS (
  SELECT dataset_id, gene_id, marker_id,
         bool_or(lod IS NOT NULL AND NOT isnan(lod)) AS scored
  FROM lod_scores GROUP BY dataset_id, gene_id, marker_id
),
per_gene AS (
  SELECT s.dataset_id, s.gene_id,
         count(*) FILTER (WHERE i.marker_id IS NOT NULL AND s.scored) AS scored_markers,
         count(*) FILTER (WHERE i.marker_id IS NULL) AS unmapped_markers
  FROM sc s LEFT JOIN ids i ON s.marker_id = i.marker_id
  GROUP BY s.dataset_id, s.gene_id
)
SELECT dataset_id, gene_id, (SELECT count(*) FROM ids)::BIGINT AS map_markers,
       scored_markers::BIGINT AS scored_markers,
       ((SELECT count(*) FROM ids) - scored_markers)::BIGINT AS unscored_markers,
       unmapped_markers::BIGINT AS unmapped_markers,
       scored_markers = (SELECT count(*) FROM ids) AS complete
FROM per_gene
