-- uses: markers, genes
SELECT DISTINCT dataset_id, gene_id, chr_gene FROM ann_raw
WHERE chr_gene IS NULL OR chr_gene NOT IN (SELECT DISTINCT chr FROM mk)
