SELECT a.* FROM gene_annot a
WHERE EXISTS (SELECT 1 FROM lod_scores s WHERE s.dataset_id = a.dataset_id AND s.gene_id = a.gene_id)
