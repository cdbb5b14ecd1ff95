SELECT dataset_id, sample_id, gene_id, gene_ord, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM gene_expression
