-- uses: located, genes, peaks
WITH line AS (SELECT DISTINCT dataset_id, gene_id, marker_id, chr, pos, lod, marker_ord FROM loc WHERE lod IS NOT NULL),
top AS (SELECT * FROM line WHERE lod >= 6),
edges AS (
  SELECT t.*,
         coalesce(max(CASE WHEN l.marker_ord < t.marker_ord AND l.lod < t.lod - 1.5 THEN l.marker_ord END), -1) AS before,
         coalesce(min(CASE WHEN l.marker_ord > t.marker_ord AND l.lod < t.lod - 1.5 THEN l.marker_ord END), 1e15) AS after
  FROM top t JOIN line l ON l.dataset_id = t.dataset_id AND l.gene_id = t.gene_id AND l.chr = t.chr
  GROUP BY ALL
),
supported AS (
  SELECT e.dataset_id, e.gene_id, e.marker_id, e.chr, e.pos, e.lod, min(l.pos) AS ci_lo, max(l.pos) AS ci_hi
  FROM edges e JOIN line l ON l.dataset_id = e.dataset_id AND l.gene_id = e.gene_id AND l.chr = e.chr
   AND l.marker_ord > e.before AND l.marker_ord < e.after
  GROUP BY e.dataset_id, e.gene_id, e.marker_id, e.chr, e.pos, e.lod, e.marker_ord
  HAVING bool_and(l.lod < e.lod OR (l.lod = e.lod AND l.marker_ord >= e.marker_ord))
),
regions AS (
  SELECT s.dataset_id, s.gene_id, s.marker_id, s.chr, s.pos, s.lod,
         max(CASE WHEN l.pos < s.ci_lo THEN l.pos END) AS region_lo,
         min(CASE WHEN l.pos > s.ci_hi THEN l.pos END) AS region_hi
  FROM supported s JOIN line l ON l.dataset_id = s.dataset_id AND l.gene_id = s.gene_id AND l.chr = s.chr
  GROUP BY ALL
),
spans AS (
  SELECT a.dataset_id, a.gene_id, a.chr,
         a.start / CASE WHEN coalesce(v.divide, true) THEN 1e6 ELSE 1 END AS first,
         coalesce(CASE WHEN isnan(a."end") THEN NULL ELSE a."end" END, a.start)
           / CASE WHEN coalesce(v.divide, true) THEN 1e6 ELSE 1 END AS last
  FROM gene_annot a LEFT JOIN ann_vote v ON v.dataset_id = a.dataset_id
  WHERE a.start IS NOT NULL AND NOT isnan(a.start)
)
SELECT r.dataset_id, r.gene_id, r.marker_id, r.chr, r.pos, r.lod, r.region_lo, r.region_hi,
       g.gene_id AS candidate_id, min(abs(r.pos - g.first)) AS distance,
       max(CASE WHEN p.local_chr = r.chr AND p.local_pos >= coalesce(r.region_lo, p.local_pos)
                 AND p.local_pos <= coalesce(r.region_hi, p.local_pos) THEN p.local_lod END) AS local_lod
FROM regions r
JOIN spans g ON g.dataset_id = r.dataset_id AND g.chr = r.chr
 AND g.first <= coalesce(r.region_hi, g.first) AND g.last >= coalesce(r.region_lo, g.last)
LEFT JOIN local_p p ON p.dataset_id = g.dataset_id AND p.gene_id = g.gene_id
GROUP BY r.dataset_id, r.gene_id, r.marker_id, r.chr, r.pos, r.lod, r.region_lo, r.region_hi, g.gene_id
