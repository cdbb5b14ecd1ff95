-- uses: located
WITH keys AS (SELECT DISTINCT dataset_id, gene_id FROM lod_scores),
best AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, gene_id ORDER BY lod DESC, marker_ord) AS r
  FROM loc WHERE lod IS NOT NULL
)
SELECT k.dataset_id, k.gene_id, b.marker_id AS max_id, b.chr AS max_chr, b.pos AS max_pos, b.lod AS max_lod
FROM keys k LEFT JOIN best b ON b.dataset_id = k.dataset_id AND b.gene_id = k.gene_id AND b.r = 1
