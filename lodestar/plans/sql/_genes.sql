scanned_keys AS (SELECT DISTINCT dataset_id, gene_id FROM lod_scores),
ann_raw AS (
  SELECT DISTINCT a.dataset_id, a.gene_id, a.symbol, a.chr AS chr_gene, a.start
  FROM gene_annot a
  JOIN scanned_keys k ON a.dataset_id = k.dataset_id AND a.gene_id = k.gene_id
),
ann_vote AS (
  SELECT dataset_id,
         coalesce(bool_and(CASE WHEN start IS NOT NULL AND chr_gene IS NOT NULL AND chr_gene <> 'MT'
                                THEN start > 200000 END), true) AS divide
  FROM ann_raw GROUP BY dataset_id
),
ann AS (
  SELECT a.dataset_id, a.gene_id, a.symbol, a.chr_gene,
         CASE WHEN v.divide THEN a.start / 1e6 ELSE a.start END AS start
  FROM ann_raw a JOIN ann_vote v ON a.dataset_id = v.dataset_id
)
