-- uses: located, genes, peaks
SELECT g.* FROM gene_peaks_all g
WHERE EXISTS (SELECT 1 FROM gene_expression e WHERE e.dataset_id = g.dataset_id AND e.gene_id = g.gene_id)
