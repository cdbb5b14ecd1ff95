-- uses: located, genes, peaks
SELECT dataset_id, gene_id, symbol, chr_gene, start, max_id, max_chr = chr_gene AS same_chr,
       CASE WHEN max_chr = chr_gene THEN abs(max_pos - start) END AS distance
FROM gene_peaks_all
