-- uses: markers
WITH sc AS (
  SELECT dataset_id, marker_id, gene_id, CASE WHEN isnan(lod) THEN NULL ELSE lod END AS lod,
         row_number() OVER (PARTITION BY dataset_id, marker_id, gene_id, CASE WHEN isnan(lod) THEN NULL ELSE lod END) AS copy
  FROM lod_scores
),
r AS (
  SELECT dataset_id, gene_id,
         CASE WHEN marker_id NOT IN (SELECT marker_id FROM mk) THEN 'unmapped_marker'
              WHEN lod IS NULL THEN 'missing_lod'
              WHEN copy > 1 THEN 'duplicate' ELSE 'ok' END AS reason
  FROM sc
)
SELECT dataset_id, reason, count(*)::BIGINT AS n_rows, count(DISTINCT gene_id)::BIGINT AS n_genes
FROM r GROUP BY dataset_id, reason
