-- uses: located, genes, peaks
WITH taken AS (
  SELECT DISTINCT dataset_id, gene_id, distal_id, distal_chr, distal_pos, distal_lod
  FROM gene_peaks_all WHERE distal_id IS NOT NULL
)
SELECT dataset_id, distal_chr, CAST(floor(distal_pos / 5.0) AS BIGINT) AS bin,
       count(DISTINCT gene_id)::BIGINT AS n_genes, avg(distal_lod) AS mean_lod
FROM taken GROUP BY dataset_id, distal_chr, CAST(floor(distal_pos / 5.0) AS BIGINT)
