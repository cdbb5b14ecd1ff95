WITH numre AS (SELECT '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$' AS re),
rows AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.dataset_id, p.gene_id, p.symbol, p.chr_gene, p.start,
      p.nearest_id, p.nearest_chr, p.nearest_pos, p.nearest_lod, p.max_id, p.max_chr, p.max_pos, p.max_lod,
      p.local_id, p.local_chr, p.local_pos, p.local_lod, p.distal_id, p.distal_chr, p.distal_pos, p.distal_lod) AS copy
  FROM prior_peaks p
),
bad AS (
  SELECT r.*, (
    (start IS NOT NULL AND start NOT IN ('NA', '') AND NOT regexp_matches(start, (SELECT re FROM numre))) OR
    (nearest_pos IS NOT NULL AND nearest_pos NOT IN ('NA', '') AND NOT regexp_matches(nearest_pos, (SELECT re FROM numre))) OR
    (nearest_lod IS NOT NULL AND nearest_lod NOT IN ('NA', '') AND NOT regexp_matches(nearest_lod, (SELECT re FROM numre))) OR
    (max_pos IS NOT NULL AND max_pos NOT IN ('NA', '') AND NOT regexp_matches(max_pos, (SELECT re FROM numre))) OR
    (max_lod IS NOT NULL AND max_lod NOT IN ('NA', '') AND NOT regexp_matches(max_lod, (SELECT re FROM numre))) OR
    (local_pos IS NOT NULL AND local_pos NOT IN ('NA', '') AND NOT regexp_matches(local_pos, (SELECT re FROM numre))) OR
    (local_lod IS NOT NULL AND local_lod NOT IN ('NA', '') AND NOT regexp_matches(local_lod, (SELECT re FROM numre))) OR
    (distal_pos IS NOT NULL AND distal_pos NOT IN ('NA', '') AND NOT regexp_matches(distal_pos, (SELECT re FROM numre))) OR
    (distal_lod IS NOT NULL AND distal_lod NOT IN ('NA', '') AND NOT regexp_matches(distal_lod, (SELECT re FROM numre)))
  ) AS is_bad
  FROM rows r
),
ok AS (
  SELECT * EXCLUDE (copy, is_bad) FROM bad b
  WHERE NOT is_bad AND copy = 1
    AND EXISTS (SELECT 1 FROM lod_scores s WHERE s.dataset_id = b.dataset_id AND s.gene_id = b.gene_id)
)
SELECT * FROM ok
