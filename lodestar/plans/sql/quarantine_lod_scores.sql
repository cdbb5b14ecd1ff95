-- uses: markers
SELECT DISTINCT dataset_id, marker_id, gene_id, lod FROM lod_scores
WHERE marker_id IN (SELECT marker_id FROM mk) AND lod IS NOT NULL AND NOT isnan(lod)
