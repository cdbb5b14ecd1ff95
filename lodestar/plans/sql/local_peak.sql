-- uses: located, genes, peaks
SELECT dataset_id, gene_id, symbol, chr_gene, start, local_id, local_chr, local_pos, local_lod
FROM gene_peaks_all
