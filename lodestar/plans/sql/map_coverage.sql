-- uses: markers
WITH shared AS (
  SELECT chr, sum(c) AS n_shared FROM (SELECT chr, pos, count(*) AS c FROM flat WHERE pos IS NOT NULL GROUP BY chr, pos)
  WHERE c > 1 GROUP BY chr
),
stats AS (SELECT chr, count(*) AS n_markers, count(pos) AS n_positioned FROM flat GROUP BY chr),
span AS (SELECT chr, min(pos) AS min_pos, max(pos) AS max_pos FROM mk GROUP BY chr)
SELECT m.chr, m.chr_ord, coalesce(s.n_markers, 0)::BIGINT AS n_markers,
       coalesce(s.n_positioned, 0)::BIGINT AS n_positioned, p.min_pos, p.max_pos,
       coalesce(sh.n_shared, 0)::BIGINT AS n_shared
FROM marker_map m LEFT JOIN stats s ON s.chr = m.chr LEFT JOIN span p ON p.chr = m.chr
LEFT JOIN shared sh ON sh.chr = m.chr
