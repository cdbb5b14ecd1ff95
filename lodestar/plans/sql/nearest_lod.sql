-- uses: located, genes, peaks
SELECT dataset_id, gene_id, symbol, chr_gene, start, nearest_id, nearest_chr, nearest_pos, nearest_lod
FROM gene_peaks_all
