-- uses: located, prior_genes, peaks, ext_peaks, shards
SELECT g.*, replace(s.shard, '.csv', '.ext.csv') AS shard
FROM gene_peaks_ext_all g JOIN shards s ON s.dataset_id = g.dataset_id AND s.gene_id = g.gene_id
