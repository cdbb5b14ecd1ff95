ext_flagged AS (
  SELECT l.*,
    EXISTS (SELECT 1 FROM prior_scanned p WHERE p.dataset_id = l.dataset_id AND p.gene_id = l.gene_id
            AND p.ext_max_chr = l.chr AND p.ext_max_pos IS NOT NULL
            AND l.pos >= greatest(0, p.ext_max_pos - 2.5) AND l.pos <= p.ext_max_pos + 2.5) AS in_max,
    EXISTS (SELECT 1 FROM prior_scanned p WHERE p.dataset_id = l.dataset_id AND p.gene_id = l.gene_id
            AND p.ext_distal_chr = l.chr AND p.ext_distal_pos IS NOT NULL
            AND l.pos >= greatest(0, p.ext_distal_pos - 2.5) AND l.pos <= p.ext_distal_pos + 2.5) AS in_distal
  FROM loc l WHERE l.lod IS NOT NULL
),
ext_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY dataset_id, gene_id ORDER BY in_max DESC, lod DESC, marker_ord) AS r_m,
    row_number() OVER (PARTITION BY dataset_id, gene_id ORDER BY in_distal DESC, lod DESC, marker_ord) AS r_d
  FROM ext_flagged
),
max_ext AS (SELECT dataset_id, gene_id, marker_id AS max_id_ext, chr AS max_chr_ext, pos AS max_pos_ext,
                   lod AS max_lod_ext FROM ext_ranked WHERE r_m = 1 AND in_max),
distal_ext AS (SELECT dataset_id, gene_id, marker_id AS distal_id_ext, chr AS distal_chr_ext,
                      pos AS distal_pos_ext, lod AS distal_lod_ext FROM ext_ranked WHERE r_d = 1 AND in_distal),
gene_peaks_ext_all AS (
  SELECT g.*, me.max_id_ext, me.max_chr_ext, me.max_pos_ext, me.max_lod_ext,
         de.distal_id_ext, de.distal_chr_ext, de.distal_pos_ext, de.distal_lod_ext
  FROM gene_peaks_all g
  LEFT JOIN max_ext me ON me.dataset_id = g.dataset_id AND me.gene_id = g.gene_id
  LEFT JOIN distal_ext de ON de.dataset_id = g.dataset_id AND de.gene_id = g.gene_id
)
