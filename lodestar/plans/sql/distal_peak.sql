-- uses: located, genes, peaks
SELECT dataset_id, gene_id, symbol, chr_gene, start, distal_id, distal_chr, distal_pos, distal_lod
FROM gene_peaks_all
