-- uses: located, prior_genes, peaks, ext_peaks
SELECT g.* FROM gene_peaks_ext_all g
WHERE EXISTS (SELECT 1 FROM gene_expression e WHERE e.dataset_id = g.dataset_id AND e.gene_id = g.gene_id)
