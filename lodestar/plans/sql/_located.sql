-- uses: markers
sc AS (
  SELECT dataset_id, marker_id, gene_id, CASE WHEN isnan(lod) THEN NULL ELSE lod END AS lod
  FROM lod_scores
),
loc AS (
  SELECT sc.dataset_id, sc.marker_id, sc.gene_id, sc.lod, mk.chr, mk.pos, mk.marker_ord
  FROM sc JOIN mk ON sc.marker_id = mk.marker_id
)
