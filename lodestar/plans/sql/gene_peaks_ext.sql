-- uses: located, prior_genes, peaks, ext_peaks
SELECT * FROM gene_peaks_ext_all
