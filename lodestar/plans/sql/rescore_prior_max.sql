-- uses: located, prior_genes, peaks, ext_peaks
SELECT dataset_id, gene_id, symbol, chr_gene, start, max_id_ext, max_chr_ext, max_pos_ext, max_lod_ext
FROM gene_peaks_ext_all
