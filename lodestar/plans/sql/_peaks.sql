-- uses: located
near_rank AS (
  SELECT a.dataset_id, a.gene_id, a.symbol, a.chr_gene, a.start, m.marker_id,
         row_number() OVER (PARTITION BY a.dataset_id, a.gene_id, a.symbol, a.chr_gene, a.start
                            ORDER BY abs(m.pos - a.start), m.marker_ord) AS rn
  FROM ann a JOIN mk m ON m.chr = a.chr_gene AND a.start IS NOT NULL
),
near AS (
  SELECT a.dataset_id, a.gene_id, a.symbol, a.chr_gene, a.start, r.marker_id AS nearest_id
  FROM ann a LEFT JOIN near_rank r
    ON r.rn = 1 AND r.dataset_id = a.dataset_id AND r.gene_id = a.gene_id
   AND r.symbol IS NOT DISTINCT FROM a.symbol AND r.chr_gene IS NOT DISTINCT FROM a.chr_gene
   AND r.start IS NOT DISTINCT FROM a.start
),
near_lod AS (
  SELECT n.*, l.chr AS nearest_chr, l.pos AS nearest_pos, l.lod AS nearest_lod
  FROM near n LEFT JOIN (SELECT DISTINCT dataset_id, gene_id, marker_id, chr, pos, lod FROM loc) l
    ON l.dataset_id = n.dataset_id AND l.gene_id = n.gene_id AND l.marker_id = n.nearest_id
),
flagged AS (
  SELECT l.*,
    EXISTS (SELECT 1 FROM ann a WHERE a.dataset_id = l.dataset_id AND a.gene_id = l.gene_id
            AND a.chr_gene = l.chr AND l.pos >= greatest(0, a.start - 2.5) AND l.pos <= a.start + 2.5) AS in_any,
    EXISTS (SELECT 1 FROM ann a WHERE a.dataset_id = l.dataset_id AND a.gene_id = l.gene_id
            AND NOT coalesce(a.chr_gene = l.chr AND l.pos >= greatest(0, a.start - 2.5)
                             AND l.pos <= a.start + 2.5, false)) AS out_some
  FROM loc l WHERE l.lod IS NOT NULL
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY dataset_id, gene_id ORDER BY lod DESC, marker_ord) AS r_max,
    row_number() OVER (PARTITION BY dataset_id, gene_id ORDER BY in_any DESC, lod DESC, marker_ord) AS r_local,
    row_number() OVER (PARTITION BY dataset_id, gene_id ORDER BY out_some DESC, lod DESC, marker_ord) AS r_distal
  FROM flagged
),
max_p AS (SELECT dataset_id, gene_id, marker_id AS max_id, chr AS max_chr, pos AS max_pos, lod AS max_lod
          FROM ranked WHERE r_max = 1),
local_p AS (SELECT dataset_id, gene_id, marker_id AS local_id, chr AS local_chr, pos AS local_pos, lod AS local_lod
            FROM ranked WHERE r_local = 1 AND in_any),
distal_p AS (SELECT dataset_id, gene_id, marker_id AS distal_id, chr AS distal_chr, pos AS distal_pos, lod AS distal_lod
             FROM ranked WHERE r_distal = 1 AND out_some),
gene_peaks_all AS (
  SELECT n.dataset_id, n.gene_id, n.symbol, n.chr_gene, n.start,
         n.nearest_id, n.nearest_chr, n.nearest_pos, n.nearest_lod,
         x.max_id, x.max_chr, x.max_pos, x.max_lod,
         lp.local_id, lp.local_chr, lp.local_pos, lp.local_lod,
         dp.distal_id, dp.distal_chr, dp.distal_pos, dp.distal_lod
  FROM near_lod n
  LEFT JOIN max_p x ON x.dataset_id = n.dataset_id AND x.gene_id = n.gene_id
  LEFT JOIN local_p lp ON lp.dataset_id = n.dataset_id AND lp.gene_id = n.gene_id
  LEFT JOIN distal_p dp ON dp.dataset_id = n.dataset_id AND dp.gene_id = n.gene_id
)
