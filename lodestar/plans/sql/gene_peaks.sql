-- uses: located, genes, peaks
SELECT * FROM gene_peaks_all
