SELECT dataset_id, marker_id, gene_id, max(CASE WHEN isnan(lod) THEN NULL ELSE lod END) AS lod
FROM lod_scores GROUP BY dataset_id, marker_id, gene_id
