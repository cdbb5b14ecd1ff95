-- uses: located, genes, peaks
WITH anchors AS (
  SELECT DISTINCT dataset_id AS ext_dataset_id, gene_id, 'local' AS peak,
         local_id AS ext_id, local_chr AS ext_chr, local_pos AS ext_pos, local_lod AS ext_lod
  FROM gene_peaks_all WHERE local_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT dataset_id, gene_id, 'distal', distal_id, distal_chr, distal_pos, distal_lod
  FROM gene_peaks_all WHERE distal_id IS NOT NULL
),
lookups AS (
  SELECT a.*, k.dataset_id
  FROM anchors a JOIN scanned_keys k ON k.gene_id = a.gene_id AND k.dataset_id <> a.ext_dataset_id
),
near_anchor AS (
  SELECT u.ext_dataset_id, u.dataset_id, u.gene_id, u.peak, l.marker_id, l.chr, l.pos, l.lod,
         row_number() OVER (PARTITION BY u.ext_dataset_id, u.dataset_id, u.gene_id, u.peak
                            ORDER BY l.lod DESC, l.marker_ord) AS place
  FROM lookups u JOIN loc l
    ON l.dataset_id = u.dataset_id AND l.gene_id = u.gene_id AND l.chr = u.ext_chr AND l.lod IS NOT NULL
   AND l.pos >= greatest(0, u.ext_pos - 2.5) AND l.pos <= u.ext_pos + 2.5
)
SELECT u.ext_dataset_id, u.dataset_id, u.gene_id, u.peak, u.ext_id, u.ext_chr, u.ext_pos, u.ext_lod,
       n.marker_id, n.chr, n.pos, n.lod,
       (SELECT max(s.lod) FROM sc s WHERE s.dataset_id = u.dataset_id AND s.gene_id = u.gene_id
        AND s.marker_id = u.ext_id) AS same_lod
FROM lookups u LEFT JOIN near_anchor n
  ON n.place = 1 AND n.ext_dataset_id = u.ext_dataset_id AND n.dataset_id = u.dataset_id
 AND n.gene_id = u.gene_id AND n.peak = u.peak
