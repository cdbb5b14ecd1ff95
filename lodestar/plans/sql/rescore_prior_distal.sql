-- uses: located, prior_genes, peaks, ext_peaks
SELECT dataset_id, gene_id, symbol, chr_gene, start, distal_id_ext, distal_chr_ext, distal_pos_ext, distal_lod_ext
FROM gene_peaks_ext_all
