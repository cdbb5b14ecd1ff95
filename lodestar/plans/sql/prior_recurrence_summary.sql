-- uses: located, prior_genes, peaks, ext_peaks
SELECT dataset_id, count(DISTINCT gene_id)::BIGINT AS n_genes,
       count(DISTINCT CASE WHEN max_id_ext IS NOT NULL THEN gene_id END)::BIGINT AS n_max_found,
       count(DISTINCT CASE WHEN max_id_ext = max_id THEN gene_id END)::BIGINT AS n_max_same,
       count(DISTINCT CASE WHEN distal_id_ext IS NOT NULL THEN gene_id END)::BIGINT AS n_distal_found,
       count(DISTINCT CASE WHEN distal_id_ext = distal_id THEN gene_id END)::BIGINT AS n_distal_same
FROM gene_peaks_ext_all GROUP BY dataset_id
