prior_typed AS (
  SELECT dataset_id, gene_id,
    CASE WHEN symbol IN ('NA', '') THEN NULL ELSE symbol END AS symbol,
    CASE WHEN chr_gene IN ('NA', '') THEN NULL ELSE chr_gene END AS chr_gene,
    CASE WHEN regexp_full_match(start, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(start AS DOUBLE) END AS start,
    CASE WHEN nearest_id IN ('NA', '') THEN NULL ELSE nearest_id END AS nearest_id,
    CASE WHEN nearest_chr IN ('NA', '') THEN NULL ELSE nearest_chr END AS nearest_chr,
    CASE WHEN regexp_full_match(nearest_pos, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(nearest_pos AS DOUBLE) END AS nearest_pos,
    CASE WHEN regexp_full_match(nearest_lod, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(nearest_lod AS DOUBLE) END AS nearest_lod,
    CASE WHEN max_id IN ('NA', '') THEN NULL ELSE max_id END AS max_id,
    CASE WHEN max_chr IN ('NA', '') THEN NULL ELSE max_chr END AS max_chr,
    CASE WHEN regexp_full_match(max_pos, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(max_pos AS DOUBLE) END AS max_pos,
    CASE WHEN regexp_full_match(max_lod, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(max_lod AS DOUBLE) END AS max_lod,
    CASE WHEN local_id IN ('NA', '') THEN NULL ELSE local_id END AS local_id,
    CASE WHEN local_chr IN ('NA', '') THEN NULL ELSE local_chr END AS local_chr,
    CASE WHEN regexp_full_match(local_pos, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(local_pos AS DOUBLE) END AS local_pos,
    CASE WHEN regexp_full_match(local_lod, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(local_lod AS DOUBLE) END AS local_lod,
    CASE WHEN distal_id IN ('NA', '') THEN NULL ELSE distal_id END AS distal_id,
    CASE WHEN distal_chr IN ('NA', '') THEN NULL ELSE distal_chr END AS distal_chr,
    CASE WHEN regexp_full_match(distal_pos, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(distal_pos AS DOUBLE) END AS distal_pos,
    CASE WHEN regexp_full_match(distal_lod, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(distal_lod AS DOUBLE) END AS distal_lod
  FROM prior_peaks
),
prior_proj AS (
  SELECT dataset_id, gene_id, symbol, chr_gene, start,
         max_id AS ext_max_id, max_chr AS ext_max_chr, max_pos AS ext_max_pos, max_lod AS ext_max_lod,
         distal_id AS ext_distal_id, distal_chr AS ext_distal_chr, distal_pos AS ext_distal_pos,
         distal_lod AS ext_distal_lod
  FROM prior_typed
),
prior_dist AS (SELECT DISTINCT * FROM prior_proj)
