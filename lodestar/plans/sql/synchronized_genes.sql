SELECT e.dataset_id, e.gene_id, min(e.gene_ord) AS gene_ord FROM gene_expression e
WHERE EXISTS (SELECT 1 FROM gene_annot a WHERE a.dataset_id = e.dataset_id AND a.gene_id = e.gene_id)
GROUP BY e.dataset_id, e.gene_id
