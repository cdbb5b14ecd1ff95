-- uses: located
SELECT dataset_id, marker_id, gene_id, lod, chr, pos, marker_ord FROM loc
