shard_genes AS (SELECT dataset_id, gene_id, min(gene_ord) AS gene_ord FROM gene_expression GROUP BY dataset_id, gene_id),
shard_tot AS (SELECT dataset_id, count(*) AS t FROM shard_genes GROUP BY dataset_id),
shard_raw AS (
  SELECT g.dataset_id, g.gene_id, g.gene_ord,
         (floor(g.gene_ord / 100) * 100 + 1)::BIGINT AS first,
         least((floor(g.gene_ord / 100) + 1) * 100, t.t)::BIGINT AS last
  FROM shard_genes g JOIN shard_tot t ON g.dataset_id = t.dataset_id
),
shard_named AS (
  SELECT *, regexp_replace(dataset_id || '_' || CAST(first AS VARCHAR) || '_' || CAST(last AS VARCHAR) || '.csv',
                           '[^A-Za-z0-9._]', '.', 'g') AS stem
  FROM shard_raw
),
shards AS (
  SELECT dataset_id, gene_id, gene_ord, first, last,
         CASE WHEN regexp_matches(stem, '^([A-Za-z]|\.[^0-9]|\.$)') THEN stem ELSE 'X' || stem END AS shard
  FROM shard_named
)
