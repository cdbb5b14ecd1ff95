WITH map_chr AS (SELECT DISTINCT chr FROM marker_map),
rows AS (
  SELECT a.*, count(*) OVER (PARTITION BY a.dataset_id, a.gene_id, a.symbol, a.chr, a.start, a."end", a.strand,
                                          a.biotype, a.description) AS n
  FROM gene_annot a
),
per_gene AS (
  SELECT dataset_id, gene_id,
         bool_or(chr IS NULL) AS null_chr,
         bool_or(start IS NULL OR isnan(start)) AS null_start,
         bool_or(chr IS NOT NULL AND chr NOT IN (SELECT chr FROM map_chr)) AS off_map,
         count(DISTINCT (symbol, chr, start)) > 1 AS conflicting,
         bool_or(n > 1) AS repeated
  FROM rows GROUP BY dataset_id, gene_id
),
scored AS (SELECT DISTINCT dataset_id, gene_id FROM lod_scores),
both_sides AS (
  SELECT coalesce(p.dataset_id, s.dataset_id) AS dataset_id, p.null_chr, p.null_start, p.off_map,
         p.conflicting, p.repeated, p.gene_id IS NOT NULL AS annotated,
         s.gene_id IS NOT NULL AS scanned
  FROM per_gene p FULL JOIN scored s ON p.dataset_id = s.dataset_id AND p.gene_id = s.gene_id
)
SELECT dataset_id,
       count(*) FILTER (WHERE null_chr)::BIGINT AS null_chr,
       count(*) FILTER (WHERE null_start)::BIGINT AS null_start,
       count(*) FILTER (WHERE off_map)::BIGINT AS off_map,
       count(*) FILTER (WHERE conflicting)::BIGINT AS conflicting,
       count(*) FILTER (WHERE repeated)::BIGINT AS repeated,
       count(*) FILTER (WHERE annotated AND NOT scanned)::BIGINT AS not_scanned,
       count(*) FILTER (WHERE scanned AND NOT annotated)::BIGINT AS not_annotated
FROM both_sides GROUP BY dataset_id
