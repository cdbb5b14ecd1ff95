-- uses: located, genes, peaks
SELECT dataset_id, count(DISTINCT gene_id)::BIGINT AS n_genes,
       count(DISTINCT CASE WHEN local_id IS NOT NULL THEN gene_id END)::BIGINT AS n_local,
       count(DISTINCT CASE WHEN max_id = local_id THEN gene_id END)::BIGINT AS n_max_local,
       count(DISTINCT CASE WHEN max_id = distal_id THEN gene_id END)::BIGINT AS n_max_distal,
       count(DISTINCT CASE WHEN max_id IS NULL THEN gene_id END)::BIGINT AS n_no_max
FROM gene_peaks_all GROUP BY dataset_id
