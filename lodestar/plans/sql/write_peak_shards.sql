-- uses: located, genes, peaks, shards
SELECT g.*, s.shard FROM gene_peaks_all g JOIN shards s ON s.dataset_id = g.dataset_id AND s.gene_id = g.gene_id
