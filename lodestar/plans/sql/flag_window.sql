-- uses: located, genes
SELECT a.dataset_id, a.gene_id, a.symbol, a.chr_gene, a.start, l.marker_id, l.chr, l.pos, l.lod,
       CASE WHEN a.start IS NOT NULL THEN greatest(0, a.start - 2.5) END AS lower,
       a.start + 2.5 AS upper,
       coalesce(l.chr = a.chr_gene AND l.pos >= greatest(0, a.start - 2.5) AND l.pos <= a.start + 2.5, false) AS in_region
FROM ann a JOIN loc l ON a.dataset_id = l.dataset_id AND a.gene_id = l.gene_id
