-- uses: located, genes
SELECT a.dataset_id, a.gene_id, a.symbol, a.chr_gene, a.start, l.marker_id, l.chr, l.pos, l.lod
FROM ann a JOIN loc l ON a.dataset_id = l.dataset_id AND a.gene_id = l.gene_id
