-- uses: shards
SELECT dataset_id, shard, min(first) AS first, max(last) AS last, count(*)::BIGINT AS n_genes
FROM shards GROUP BY dataset_id, shard
